"""End-to-end tests of the command-line interface on synthetic data."""

import json
from datetime import date

import pytest

from cuadre.cli import main
from tests.comparing import assert_rows
from tests.tables import HOT_ACCOUNT


def test_listed_report_runs_and_writes_output(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "latest_transactions" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "latest_transactions",
                "--data-dir",
                odd_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_parameters_and_policy_fields_are_passed_to_query(
    spark, odd_dir, tmp_path, capsys
):
    def run_query(name, *settings):
        main(
            [
                "run",
                name,
                "--data-dir",
                odd_dir,
                "--output",
                str(tmp_path / name),
                *(f"--set={s}" for s in settings),
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    statement_df = run_query(
        "web_annual_statement", "year=2023", f"account={HOT_ACCOUNT}"
    )
    assert_rows(
        statement_df.selectExpr("cuenta_id", "year(fecha)").distinct(),
        [(HOT_ACCOUNT, 2023)],
    )
    assert_rows(
        run_query("approx_anomaly_thresholds", "anomaly_threshold=1e17")
        .select("sobre_umbral")
        .distinct(),
        [(0,)],
    )
    for invalid_setting in ("colour=red", "year=soon"):
        with pytest.raises(SystemExit, match="year"):
            run_query("web_annual_statement", invalid_setting)
    assert main(["describe", "saga_history"]) == 0
    assert "Parameters: transfer" in capsys.readouterr().out
