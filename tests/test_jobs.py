"""Test batch job results, written output, and handling of invalid input, reruns and failures."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct

from cuadre.jobs import (
    launcher,
    launcher_sql,
    maintenance,
    maintenance_sql,
    partitioned,
    provisioning,
)
from cuadre.plans.quality import quality_gate_by_file
from cuadre.sinks.tables import VersionedOutput
from cuadre.sources.layouts import TRANSACTIONS
from cuadre.sources.tables import read_table
from cuadre.storage import Folder, work_area
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.tables import make_line_rows, read_rows, write_tables

# Synthetic CSV lines, one per validation outcome.
GOOD = "1,2024-01-01,10,debito"
FILTERED = "2,2024-01-01,0,debito"
BAD = "3,2024-01-01,10,otro"


@pytest.fixture
def area(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "area"))


def test_quality_gate_verdicts_at_thresholds(strained, tmp_path):
    files = {
        "empty": [],
        "exactly three quarters": [GOOD, BAD, BAD, BAD],
        "four fifths": [GOOD, BAD, BAD, BAD, BAD],
        "mostly filtered": [GOOD, *[FILTERED] * 9],
        "only filtered": [FILTERED],
        "at the limit": [GOOD] * 300 + [BAD] * 900,
        "over the limit": [GOOD] * 400 + [BAD] * 902,
    }
    lines = make_line_rows(files)
    verdicts_df = quality_gate_by_file(
        strained, write_tables(tmp_path, archivo_transacciones=lines)
    )
    expected = [
        "CONTINUAR",
        "CONTINUAR",
        "SOBRE_TOLERANCIA",
        "CONTINUAR",
        "SIN_FILAS",
        "CONTINUAR",
        "LIMITE",
    ]
    abort_positions = [None] * 6 + [lines[-2]["secuencia"]]
    assert_rows(
        verdicts_df.select("archivo", "veredicto", "aborta_en"),
        zip(files, expected, abort_positions),
    )


def test_migration_publishes_nothing_if_any_quality_gate_fails(spark, tmp_path, area):
    accounts = make_line_rows({"a.csv": ["1,Ana,10,30,ahorro"]})
    movements = make_line_rows({"m.csv": ["x"]})
    folder = write_tables(
        tmp_path, archivo_cuentas=accounts, archivo_movimientos=movements
    )
    assert provisioning.job_legacy_migration(spark, folder, area.path).isEmpty()
    assert not (area / "servicio").exists()


def test_initial_load_skips_populated_tables(spark, odd_dir, sample_dir, area):
    first_run_rows = collect_rows(
        provisioning.job_initial_load(spark, odd_dir, area.path)
    )
    rerun_df = provisioning.job_initial_load(spark, sample_dir, area.path)
    assert_rows(
        rerun_df, [row | {"ignoradas": 0, "descartadas": 0} for row in first_run_rows]
    )


def test_copy_raises_on_duplicate_primary_key(spark, tmp_path):
    with pytest.raises(provisioning.PrimaryKeyError, match="2 rows with cuenta_id 5"):
        provisioning.job_copy_service_tables(
            spark, write_tables(tmp_path, cuenta=[{"cuenta_id": 5}] * 2)
        )


def test_dead_letter_files_round_trip(on_all_tables):
    def check(session, folder):
        errors_df = maintenance.dead_letter_file(session, folder)
        assert_matches_sql(
            errors_df.drop("motivo"),
            maintenance_sql.ERROR_RECORDS_WITHOUT_REASON,
            folder,
        )
        assert all(
            record["campo"] in record["motivo"] for record in collect_rows(errors_df)
        )

    on_all_tables(check)


def test_dead_letter_files_use_standard_csv_quoting(spark, tmp_path, area):
    folder = write_tables(
        tmp_path,
        archivo_transacciones=make_line_rows({"a.csv": [' "7x" ,2024-01-01,1\\,ñ\n']}),
    )
    maintenance.dead_letter_file(spark, folder, area.path)
    files = Path(
        VersionedOutput(area / "errores" / TRANSACTIONS.source).current().path
    ).glob("*.csv")
    header, record = max(
        (file.read_text("utf-8").splitlines() for file in files), key=len
    )
    assert record.endswith(
        '"2","LECTURA","id","el campo \'id\' no es un entero de 64 bits: \'7x\'"," ""7x"" ,2024-01-01,1\\,ñ "'
    )
    values = dict(zip(*csv.reader([header, record])))
    assert values["registrado_en"] and values["trabajador"].startswith("tarea-")


def test_report_file_preserves_line_order(strained, odd_dir, area):
    lines_df = maintenance.annual_report_text(strained, odd_dir, area.path).orderBy(
        "numero"
    )
    part_files = sorted(
        Path(VersionedOutput(area / "informe_anual").current().path).glob("part-*")
    )
    assert "".join(file.read_text("utf-8") for file in part_files).splitlines() == [
        line["texto"] for line in collect_rows(lines_df)
    ]


def test_appended_movements_get_new_ids(on_all_tables):
    def check(session, folder):
        area = work_area(session, None, "test")
        appended_df = maintenance.movement_append(session, folder, area.path)
        assert_matches_sql(
            appended_df.drop("id"),
            maintenance_sql.APPENDED_MOVEMENTS_WITHOUT_ID,
            folder,
        )
        maintenance.movement_append(session, folder, area.path)
        maintenance.movement_append(session, folder, area.path, delivery=1)
        expected_count = (
            len(read_rows(folder, "movimiento_anual")) + 2 * appended_df.count()
        )
        movements_df = session.read.parquet((area / "movimiento_anual").path)
        assert_rows(
            movements_df.agg(count("*"), count_distinct("id")),
            [(expected_count, expected_count)],
        )

    on_all_tables(check)


@pytest.mark.parametrize(
    ("lines", "sizes"), [(1000, [334, 333, 333]), (5, [2, 2, 1]), (2, [1, 1]), (0, [0])]
)
def test_ranges_are_balanced(lines, sizes):
    assert [
        len(line_range)
        for line_range in partitioned.split_into_balanced_ranges(lines, 3)
    ] == sizes


def test_recovery_drill(on_all_tables):
    def check(session, folder):
        runs_df = launcher.job_launch_and_relaunch(session, folder).drop(
            "duracion_ms", "filas_por_segundo"
        )
        assert_matches_sql(runs_df, launcher_sql.DRILL_OUTCOMES_WITHOUT_TIMINGS, folder)

    on_all_tables(check)


def test_persistent_failure_is_retried_three_times_with_exponential_backoff(
    area, tmp_path, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(launcher, "sleep", retry_delays.append)
    result = launcher.launch("intereses", area, csv_dir=str(tmp_path / "missing"))
    assert (retry_delays, result.exit_code) == ([5, 10, 20], 1)
    history_df = launcher.launch_history(area, "intereses").read()
    assert_rows(
        history_df.select("lanzamientos", "estado", "causa"),
        [(attempt, "FAILED", "TECNICA") for attempt in (1, 2, 3, 4)],
    )


def test_initial_load_reads_csv_directories_leniently(spark, empty_dir, tmp_path, area):
    # Synthetic CSV lines.
    lines = [
        "header",
        " 1 ,2024-02-31,5,OTRO,extra",
        "2,2024-01-01",
        '3,2024-01-01,"5",debito',
        FILTERED,
        "",
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "export.csv").write_text("\n".join(lines))
    provisioning.job_initial_load(
        spark, empty_dir, area.path, csv_dirs={"transaccion": str(tmp_path / "csv")}
    )
    loaded_df = spark.read.parquet(
        str(next((tmp_path / "area").rglob("transaccion/version=1")))
    )
    assert_rows(
        loaded_df.select("id", "fecha", "monto", "tipo"),
        [(1, date(2024, 2, 29), 5, "desconocido")],
    )
