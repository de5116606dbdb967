"""Test the partitioning and query plan properties that let operators scale to large, skewed data."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when
from cuadre.operators.keyed import join_lookup
from cuadre.operators.ordered import add_running_totals, add_rolling_totals
from cuadre.operators.slices import SLICE, plan_slices
from cuadre.plans import accounts, audit, channels, ingest
from tests.comparing import assert_rows, collect_rows
from tests.tables import HOT_ACCOUNT


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_skewed_df(spark, num_rows: int) -> DataFrame:
    """Create a DataFrame where a third of the rows have key 0, a sixth a null key, and the rest low-frequency keys."""
    row_id = col("id")
    return spark.range(num_rows).withColumn(
        "key",
        when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % (num_rows // 5) - 50),
    )


def test_slices_are_balanced_with_hot_key(spark):
    df = create_skewed_df(spark, 60_000)
    sliced_df = plan_slices(df, ["key"], ["id"], 60_000, at_least=30).assign(df)
    slice_sizes = [
        row["count"] for row in collect_rows(sliced_df.groupBy(SLICE).count())
    ]
    assert sum(slice_sizes) == 60_000 and max(slice_sizes) < 2 * 60_000 / 30
    split_keys_df = (
        sliced_df.groupBy("key")
        .agg(count_distinct(SLICE).alias("slices"))
        .filter("slices > 1")
    )
    assert_rows(split_keys_df.select("key"), [(0,), (None,)])


@pytest.mark.parametrize("slice_rows", ["3", "100"])
def test_running_and_rolling_totals_are_correct_across_slices(spark, slice_rows):
    session = spark.newSession()
    session.conf.set("spark.cuadre.smallRows", "0")
    session.conf.set("spark.cuadre.sliceRows", slice_rows)
    df = create_skewed_df(session, 120)
    ids_by_key = {}
    for row in collect_rows(df):
        ids_by_key.setdefault(row["key"], []).append(row["id"])
    sum_exprs = {"total": col("id")}
    expected_running = [
        pair for ids in ids_by_key.values() for pair in zip(ids, accumulate(ids))
    ]
    assert_rows(
        add_running_totals(df, ["key"], ["id"], sum_exprs).drop("key"), expected_running
    )
    expected_rolling = [
        (row_id, sum(ids[: i + 1][-10:]))
        for ids in ids_by_key.values()
        for i, row_id in enumerate(ids)
    ]
    assert_rows(
        add_rolling_totals(df, ["key"], ["id"], sum_exprs, span=10).drop("key"),
        expected_rolling,
    )


def test_lookup_on_unmaterialized_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = create_skewed_df(session, 60_000)
    joined_df = (
        join_lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_latest_movements_are_limited_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(channels.mobile_summary(spark, sample_dir)),
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "descripcion" not in get_physical_plan(
        channels.web_portfolio(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(fecha,2024-01-01)" in get_physical_plan(
        channels.web_annual_statement(spark, sample_dir)
    )


def test_text_is_parsed_once_regardless_of_filters(spark, sample_dir):
    assert (
        get_physical_plan(
            ingest.validate_transactions(spark, sample_dir).filter("monto > 5")
        ).count("regexp_extract_all")
        == 1
    )
    assert (
        get_physical_plan(audit.saga_latency(spark, sample_dir)).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        channels.web_annual_statement,
        channels.web_statement_requests,
        accounts.account_movement_history,
    ],
)
def test_account_filter_is_pushed_down_and_matches_full_report(spark, odd_dir, report):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    account_df = report(session, odd_dir, account=HOT_ACCOUNT)
    assert (
        f"EqualTo(cuenta_id,{HOT_ACCOUNT})" in get_physical_plan(account_df)
        and not account_df.isEmpty()
    )
    assert_rows(
        account_df,
        collect_rows(report(spark, odd_dir).filter(col("cuenta_id") == HOT_ACCOUNT)),
    )


@pytest.mark.parametrize("report", [audit.saga_history, audit.saga_state_rebuild])
def test_transfer_filter_matches_full_report(spark, odd_dir, report):
    expected = collect_rows(report(spark, odd_dir).orderBy("transferencia_id").limit(1))
    assert_rows(
        report(spark, odd_dir, transfer=expected[0]["transferencia_id"]), expected
    )


def test_statement_totals_and_saga_rebuild_use_single_pass(spark, sample_dir):
    assert (
        get_physical_plan(channels.web_annual_statement(spark, sample_dir)).count(
            "movimiento_anual.parquet"
        )
        == 1
    )
    assert "windowspecdefinition(transferencia_id" not in get_physical_plan(
        audit.saga_state_rebuild(spark, sample_dir)
    )
