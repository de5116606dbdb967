"""Test that loading files in parallel produces the same ledger as loading them sequentially."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from cuadre.operators.routing import EXACT_AMOUNT, route_strict
from cuadre.sources.layouts import TRANSACTIONS
from cuadre.sources.tables import LINE_SCHEMA, SCHEMAS, create_empty_df, read_table
from cuadre.storage import Folder, materialize
from cuadre.streaming.ledger import (
    DELIVERY_POLICY,
    IncrementalLedger,
    stream_ledger_deliveries,
)
from tests.comparing import assert_rows, collect_rows
from tests.tables import make_line_rows, read_rows, write_tables
from tests.test_recovery import stopped_before_publishing
from tests.test_scaling import get_physical_plan

POLICY = replace(DELIVERY_POLICY, skip_limit=4)

# Synthetic files covering every quality gate verdict.
FILES = {
    "z": [
        "1,2024-01-01,10,debito",
        "2,2024-01-01,10.0,debito",
        "1,2024-01-02,2500.001,credito",
    ],
    "y": [],
    "x": ["3,2024-01-01,10,debito", "2,2024-01-01,7,debito", "bad"],
    "w": ["bad", "4,2024-01-03,0,debito"],
    "v": ["bad", "bad", "bad", "bad", "5,2024-01-03,1,debito"],
    "u": [
        "9,2024-01-04,2,debito",
        "bad",
        "bad",
        "bad",
        "bad",
        "bad",
        "6,2024-01-04,100,debito",
    ],
}


def compute_expected_journal(session, folder, skip_limit):
    ledger = {
        row["id"]: (row["monto"] or 0, row["anomalia"])
        for row in read_rows(folder, "transaccion")
    }
    raw_df = read_table(session, folder, TRANSACTIONS.source)
    lines_by_file = {
        line["archivo"]: [] for line in collect_rows(raw_df.orderBy("secuencia"))
    }
    for line in collect_rows(route_strict(raw_df, TRANSACTIONS).orderBy("secuencia")):
        lines_by_file[line["archivo"]].append(line)
    for file_name, lines in lines_by_file.items():
        outcomes, first_id_by_key, changes = Counter(), {}, {}
        for line in (line for line in lines if outcomes["DESCARTADA"] <= skip_limit):
            outcomes[line["desenlace"]] += 1
            if line["desenlace"] == "ESCRITA":
                first_id = first_id_by_key.setdefault(
                    (line["fecha"], line[EXACT_AMOUNT], line["tipo"]), line["id"]
                )
                changes[line["id"]] = (
                    line["monto"],
                    first_id != line["id"] or Decimal(line[EXACT_AMOUNT]) > 2500,
                )
        verdicts = {
            "LIMITE": outcomes["DESCARTADA"] > skip_limit,
            "SIN_FILAS": outcomes.total() and not changes,
            "SOBRE_TOLERANCIA": 4 * outcomes["DESCARTADA"] > 3 * outcomes.total(),
            "CONTINUAR": True,
        }
        inserted = len(changes.keys() - ledger.keys())
        ledger |= changes
        totals = [sum(row[index] for row in ledger.values()) for index in (0, 1)]
        yield file_name, next(filter(verdicts.get, verdicts)), inserted, len(
            changes
        ) - inserted, len(ledger), *totals


def test_journal_matches_sequential_load(on_all_tables):
    def check(session, folder):
        journal_df = stream_ledger_deliveries(
            session, folder, policy=replace(POLICY, skip_limit=40)
        )
        assert_rows(journal_df, compute_expected_journal(session, folder, 40))

    on_all_tables(check)


@pytest.mark.parametrize(
    ("instalments", "stop"), [(1, "/transaccion/version=2"), (3, "/resumen_diario/")]
)
def test_all_verdicts_match_expected_after_restart(spark, tmp_path, instalments, stop):
    existing_rows = [{"id": 9, "fecha": date(2023, 5, 5), "anomalia": True}]
    folder = write_tables(
        tmp_path / "tables",
        archivo_transacciones=make_line_rows(FILES),
        transaccion=existing_rows,
    )
    area = Folder(spark, str(tmp_path / "area"))
    with stopped_before_publishing(stop):
        stream_ledger_deliveries(spark, folder, area.path, instalments, POLICY)
    assert_rows(
        stream_ledger_deliveries(spark, folder, area.path, instalments, POLICY),
        [
            ("z", "CONTINUAR", 2, 0, 3, 2510, 3),
            ("y", "CONTINUAR", 0, 0, 3, 2510, 3),
            ("x", "CONTINUAR", 1, 1, 4, 2517, 2),
            ("w", "SIN_FILAS", 0, 0, 4, 2517, 2),
            ("v", "SOBRE_TOLERANCIA", 1, 0, 5, 2518, 2),
            ("u", "LIMITE", 0, 1, 5, 2520, 1),
        ],
    )
    ledger = IncrementalLedger(area, read_table(spark, folder, "transaccion"))
    as_of_x = [
        (date(2023, 5, 5), 0, 0, 1, 1),
        (date(2024, 1, 1), 17, 0, 2, 0),
        (date(2024, 1, 2), 0, 2500, 1, 1),
    ]
    assert_rows(ledger.job.summary.read(), as_of_x)
    assert_rows(
        ledger.errors.read().groupBy("archivo").count(),
        [("x", 1), ("w", 1), ("v", 4), ("u", 5)],
    )
    assert_rows(
        ledger.job.ledger.read().select("id", "monto"),
        [(1, 2500), (2, 7), (3, 10), (5, 1), (9, 2)],
    )


@pytest.fixture
def empty_ledger(spark, tmp_path) -> IncrementalLedger:
    return IncrementalLedger(
        Folder(spark, str(tmp_path / "area")),
        create_empty_df(spark, SCHEMAS["transaccion"]),
        POLICY,
    )


def test_skip_limit_avoids_shuffle_and_raw_text_is_pruned(
    spark, tmp_path, empty_ledger
):
    folder = write_tables(
        tmp_path / "tables", archivo_transacciones=make_line_rows(FILES)
    )
    with (
        patch(
            "cuadre.streaming.ledger.materialize", wraps=materialize
        ) as materialize_spy,
        patch.object(
            empty_ledger.errors, "append", wraps=empty_ledger.errors.append
        ) as append_spy,
    ):
        empty_ledger.handle(0, read_table(spark, folder, TRANSACTIONS.source))
    (changes_df,) = (
        call.args[0]
        for call in materialize_spy.call_args_list
        if "motivo_anomalia" in call.args[0].columns
    )
    assert not {"contenido", "texto_fecha", "texto_monto"} & set(changes_df.columns)
    assert "hashpartitioning" not in get_physical_plan(append_spy.call_args.args[1])


def test_handles_null_file_names_null_content_and_duplicate_lines(spark, empty_ledger):
    # Synthetic test data.
    lines = [
        *[(1, "a", 2, "1,2024-01-01,03000,debito")] * 2,
        (2, "a", 3, "2,2024-01-01,3000.0,debito"),
        (3, "a", 4, None),
        *[(4, "a", 5, "bad"), (5, "a", 6, "")] * 2,
        (6, "a", 7, "3,2024-01-01,5,debito"),
        *((number, None, number, "bad") for number in range(7, 13)),
    ]
    empty_ledger.handle(0, spark.createDataFrame(lines, LINE_SCHEMA))
    assert_rows(
        empty_ledger.errors.read().groupBy("archivo").count(), [("a", 5), (None, 6)]
    )
    assert_rows(
        empty_ledger.journal.read(),
        [("a", "LIMITE", 2, 0, 2, 6000, 2, 1), (None, "LIMITE", 0, 0, 2, 6000, 2, 7)],
    )
    assert_rows(
        empty_ledger.job.ledger.read().select("id", "motivo_anomalia"),
        [
            (1, "monto 03000 supera el umbral 2500"),
            (
                2,
                "posible duplicado de (2024-01-01|3000|debito) y monto sobre el umbral 2500",
            ),
        ],
    )
