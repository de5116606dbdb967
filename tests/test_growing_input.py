"""Test that a work area ingests new input exactly once, rejects modified input and processes only the increment."""

import json
import os
from datetime import date

import pytest

from cuadre.jobs import maintenance, transfers
from cuadre.jobs.recovery import job_saga_recovery
from cuadre.sinks.tables import ClusteredTable
from cuadre.sources.deliveries import Deliveries, InputChangedError
from cuadre.sources.tables import SCHEMAS, conform
from cuadre.storage import Folder
from cuadre.streaming.runner import catch_up
from tests.comparing import assert_rows, collect_rows
from tests.one_by_one import read_transfer_requests
from tests.tables import read_rows, write_tables
from tests.test_recovery import stopped_before_publishing


def run_incrementally(job, spark, source_dir, tmp_path, table_name, rows):
    """Run ``job`` on the first half of ``rows``, then on all of them in the same work area; return the last result."""
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    for snapshot in (rows[: len(rows) // 2], rows):
        result_df = job(
            spark,
            write_tables(tmp_path / "tables", **(tables | {table_name: snapshot})),
            str(tmp_path / "area"),
        )
    return result_df


def test_incremental_intake_matches_single_run(spark, odd_dir, tmp_path):
    job = transfers.job_transfer_intake
    incremental_df = run_incrementally(
        job,
        spark,
        odd_dir,
        tmp_path,
        "solicitud_transferencia",
        read_transfer_requests(odd_dir),
    )
    assert_rows(incremental_df, collect_rows(job(spark, odd_dir)))


def test_movements_are_appended_exactly_once(spark, odd_dir, tmp_path):
    lines = sorted(
        read_rows(odd_dir, "archivo_movimientos"), key=lambda line: line["secuencia"]
    )
    incremental_df = run_incrementally(
        maintenance.movement_append,
        spark,
        odd_dir,
        tmp_path,
        "archivo_movimientos",
        lines,
    )
    assert_rows(
        incremental_df, collect_rows(maintenance.movement_append(spark, odd_dir))
    )


def test_ingests_rows_arriving_mid_run_and_rejects_modified_rows(spark, tmp_path):
    def write_transactions(*rows):
        return write_tables(
            tmp_path / "tables",
            transaccion=[{"id": key, "tipo": txn_type} for key, txn_type in rows],
        )

    deliveries = Deliveries(
        Folder(spark, str(tmp_path / "area")),
        write_transactions((1, "a")),
        "transaccion",
    )
    ingested = []
    for batch_id, batch_df in deliveries.unfinished():
        ingested.append((batch_id, [row.id for row in batch_df.collect()]))
        if batch_id == 0:
            write_transactions((1, "a"), (2, "b"))
    assert ingested == [(0, [1]), (1, [2])]
    write_transactions((2, "b"))
    assert list(deliveries.unfinished()) == []
    write_transactions((1, "altered"), (3, "c"))
    with pytest.raises(InputChangedError, match="1 rows of transaccion"):
        list(deliveries.unfinished())


def test_ingested_files_are_not_reread(spark, tmp_path):
    table_path = tmp_path / "tables" / "transaccion.parquet"
    conform(spark.range(0, 3, 1, 1), SCHEMAS["transaccion"]).write.parquet(
        str(table_path)
    )
    deliveries = Deliveries(
        Folder(spark, str(tmp_path / "area")), str(table_path.parent), "transaccion"
    )
    assert [batch_df.count() for _, batch_df in deliveries.unfinished()] == [3]

    # Corrupt the file so a reread would fail, preserving its size and mtime so it appears unchanged.
    (ingested_file,) = table_path.glob("*.parquet")
    file_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(file_stat.st_size))
    os.utime(ingested_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    conform(spark.range(2, 5, 1, 1), SCHEMAS["transaccion"]).write.mode(
        "append"
    ).parquet(str(table_path))
    assert [
        sorted(row.id for row in batch_df.collect())
        for _, batch_df in deliveries.unfinished()
    ] == [[3, 4]]


@pytest.mark.parametrize(
    "job",
    [
        transfers.job_bulk_transfers,
        transfers.job_transfer_saga,
        transfers.job_atm_operations,
        job_saga_recovery,
    ],
)
def test_full_backlog_job_rejects_changed_input(
    spark, empty_dir, odd_dir, tmp_path, job
):
    job(spark, empty_dir, str(tmp_path))
    with pytest.raises(InputChangedError, match="use a new work area"):
        job(spark, odd_dir, str(tmp_path))


def test_upsert_rewrites_only_affected_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = ClusteredTable(Folder(session, str(tmp_path)), "id bigint, n bigint", "id")
    table.upsert(session.range(800).selectExpr("id", "0 AS n"))
    files_before = table.files()
    updates_df = session.range(400, 401).selectExpr("id", "1 AS n")
    with stopped_before_publishing("version=2"):
        table.upsert(updates_df)
    assert table.files() == files_before

    table.upsert(updates_df)
    assert len(files_before) == 8 and len(set(files_before) - set(table.files())) == 1
    assert_rows(table.read(), [(key, int(key == 400)) for key in range(800)])
