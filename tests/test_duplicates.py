"""Test that duplicates are marked in a single shuffle that also distributes hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from cuadre.operators import slices
from cuadre.operators.enrichment import mark_duplicates
from tests.comparing import assert_rows
from tests.test_scaling import get_physical_plan


def test_marks_duplicates_in_single_shuffle(strained):
    lines_df = strained.range(1000).selectExpr(
        "id AS secuencia", "id", "id % 900 AS monto"
    )
    marked_df = mark_duplicates(lines_df, ["monto"], "id")
    duplicate_of = {row.id: row.duplicado_de for row in marked_df.collect()}
    assert duplicate_of == {
        key: key - 900 if key >= 900 else None for key in range(1000)
    }
    assert (
        get_physical_plan(marked_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange")
        == 1
    )


def test_hot_and_null_keys_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amount_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS monto"
    marked_df = mark_duplicates(
        session.range(120_000).selectExpr("id AS secuencia", "id", amount_expr),
        ["monto"],
        "id",
    )
    partition_stats_df = marked_df.groupBy(spark_partition_id()).agg(
        count("*"), count_if(col("duplicado_de") == 0)
    )
    _, partition_sizes, duplicate_counts = zip(*partition_stats_df.collect())
    assert max(partition_sizes) < 1.2 * 120_000 / 8 and sum(duplicate_counts) == 39_999


@pytest.mark.parametrize(
    ("copies", "hot_keys"),
    [(1, 10), (20, 10), (20, 2)],
    ids=["rare", "hot", "too many hot"],
)
def test_handles_nulls_and_repeated_rows(strained, monkeypatch, copies, hot_keys):
    monkeypatch.setattr(slices, "MAX_HOT_KEYS", hot_keys)
    expected = [
        *[
            (2, 5, "a", 1, 7),
            (1, 7, "a", 1, None),
            (3, 7, "a", 1, None),
            (4, None, "a", 1, 7),
            (None, 9, "a", 1, 7),
        ],
        *[(5, 1, "b", 1, None), (6, 1, "b", 1, None), (7, None, "b", 1, None)],
        *[(8, None, "c", 1, None), (9, 2, "c", 1, None), (10, 3, "c", 1, None)],
        *[
            (11, 1, None, 1, None),
            (12, 2, None, 1, None),
            (13, 1, "a", None, None),
            (13, 2, "a", None, None),
        ],
        *[(14, 1, "", 1, None), (15, 2, "", 1, 1)],
    ] * copies
    lines_df = strained.createDataFrame(
        [row[:4] for row in expected], "secuencia int, id int, tipo string, monto int"
    )
    assert_rows(mark_duplicates(lines_df, ["tipo", "monto"], "id"), expected)
    assert_rows(mark_duplicates(lines_df.limit(0), ["tipo", "monto"], "id"), [])
