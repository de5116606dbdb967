"""Test that an upsert into a clustered table shuffles rows once, regardless of duplicate keys."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cuadre.sinks import tables
from cuadre.storage import Folder
from tests.comparing import assert_rows
from tests.test_scaling import get_physical_plan

SCHEMA = "id bigint, n bigint"


def create_clustered_table(session, path) -> tables.ClusteredTable:
    return tables.ClusteredTable(Folder(session, str(path)), SCHEMA, "id")


def test_upsert_merges_and_writes_sorted_files_with_one_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = create_clustered_table(session, tmp_path)
    existing_df = session.range(300, 800).selectExpr("id", "-1L AS n")
    with (
        patch.object(
            tables, "materialize", wraps=tables.materialize
        ) as materialize_spy,
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        table.upsert(
            session.range(1000).selectExpr("id % 500 AS id", "id AS n", "id AS turn"),
            existing_df,
            ["turn"],
        )
    plans = get_physical_plan(materialize_spy.call_args.args[0]) + get_physical_plan(
        write_spy.call_args.args[0]._df
    )
    assert plans.count("Exchange") == 1

    assert_rows(
        table.read(), [(key, key + 500 if key < 500 else -1) for key in range(800)]
    )
    keys_per_file = [
        pq.ParquetFile(tmp_path / name).read()["id"].to_pylist()
        for name in sorted(table.files())
    ]
    assert len(keys_per_file) == 8 and [
        key for keys in keys_per_file for key in keys
    ] == list(range(800))


def test_upsert_parallelism_scales_with_table_size(strained, tmp_path):
    table = create_clustered_table(strained, tmp_path)
    table.upsert(
        strained.range(100).selectExpr("id", "1 AS n"),
        strained.range(1400).selectExpr("id", "0 AS n"),
        ["n"],
    )
    assert len(table.files()) == 20
    assert_rows(table.read(), [(key, int(key < 100)) for key in range(1400)])


def test_hot_key_is_deduplicated_before_merge(spark, tmp_path):
    table = create_clustered_table(spark, tmp_path)
    updates_df = spark.range(60_000).selectExpr(
        "IF(id % 1000 = 0, id, 7) AS id", "id AS n"
    )
    with patch.object(
        tables, "upsert_sorted", wraps=tables.upsert_sorted
    ) as upsert_spy:
        table.upsert(
            updates_df, spark.range(7, 9).selectExpr("id", "99999 AS n"), ["n"]
        )
    assert upsert_spy.call_args.args[1].count() == 61
    assert_rows(
        table.read(),
        [(7, 59_999), (8, 99_999), *((key, key) for key in range(0, 60_000, 1000))],
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_null_and_duplicate_keys_in_source_and_target(strained, tmp_path, copies):
    existing_df = strained.createDataFrame(
        [(None, 1), (None, 2), (1, 3), (1, 4), (2, 5), (2, 6), (2, 6)], SCHEMA
    )
    update_rows = [
        (None, 10, 1),
        (None, 11, 2),
        (1, 12, None),
        (1, None, 3),
        (3, 13, 4),
        (3, 13, 4),
        (4, 14, None),
    ]
    updates_df = strained.createDataFrame(update_rows * copies, f"{SCHEMA}, turn int")
    unchanged_rows = [(None, 1), (None, 2), (2, 5), (2, 6), (2, 6)]

    latest_table = create_clustered_table(strained, tmp_path / "latest")
    for batch_df in (updates_df, updates_df.limit(0)):
        latest_table.upsert(batch_df, existing_df, ["turn"])
        assert_rows(
            latest_table.read(),
            [*unchanged_rows, (None, 11), (1, None), (3, 13), (4, 14)],
        )

    unranked_table = create_clustered_table(strained, tmp_path / "unranked")
    unranked_table.upsert(updates_df, existing_df)
    assert_rows(
        unranked_table.read(),
        unchanged_rows + [row[:2] for row in update_rows] * copies,
    )
