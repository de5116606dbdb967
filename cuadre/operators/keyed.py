"""Skew-resistant ranking, lookup and upsert operations on keyed rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns while preventing the optimizer from inlining their expressions into downstream filters.

    Catalyst pushes a filter below a projection by substituting every expression that the filter depends on, which
    repeats expensive parsing many times per row. It never pushes down a filter on the output of a generator.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(struct_col)))


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows for each key.

    Spark applies a small rank limit on the map side as well, so each input partition shuffles at most ``n`` rows
    per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1 in ``posicion``. Each partition sends only its top ``n``."""
    entry = struct(struct(*order).alias("key"), struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_df.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias("posicion"), "col.*"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key. Null keys never match.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise splits skewed
    partitions. It can only split them when both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning, which does not hold for a table that was just aggregated by the same key. Wrapping the
    join key in a struct guarantees both conditions.
    """
    value_cols = [name for name in lookup_df.columns if name not in key]
    keyed_df = lookup_df.dropna(subset=list(key)).select(
        struct(*key).alias("_key"), *value_cols
    )
    return df.join(keyed_df, struct(*key) == col("_key"), how).drop("_key")


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, or return ``df`` unchanged if ``keys_df`` is None."""
    return (
        df
        if keys_df is None
        else join_lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``incoming``, which must have one row per key, plus the ``stored`` rows with no matching key."""
    return union_by_name(
        [incoming, stored.join(incoming.select(*key), list(key), "left_anti")]
    )


def upsert_sorted(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    order: Sequence[Column | str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` and sort by key. If ``order`` is given, keep only the first incoming row per key.

    The range shuffle for the sort also co-locates each key's rows, so no other shuffle is needed. It scans both
    inputs twice and never splits a key, so they should be materialized, with hot keys reduced beforehand. ``ranges``
    is the number of range partitions; Spark chooses it if omitted.
    """
    union_df = union_by_name(
        [
            incoming.withColumn("_stored", lit(False)),
            stored.withColumn("_stored", lit(True)),
        ]
    )
    key_window = (
        Window.partitionBy(key)
        .orderBy("_stored", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    keep_stored = first("_stored").over(key_window) | isnull(key)
    keep_incoming = row_number().over(key_window) == 1 if order else lit(True)
    partitioned_df = (
        union_df.repartitionByRange(ranges, key)
        if ranges
        else union_df.repartitionByRange(key)
    )
    flagged_df = partitioned_df.withColumn(
        "_stays", when(col("_stored"), keep_stored).otherwise(keep_incoming)
    )
    return (
        flagged_df.filter("_stays").drop("_stored", "_stays").sortWithinPartitions(key)
    )
