"""Range-partition ordered groups into evenly sized slices to mitigate skew.

Order-dependent operations normally process a whole group in one task. Here rows are instead range-partitioned
on (group, order), with boundaries at sampled quantiles. Typical groups stay in a single slice, while a group
larger than a slice spans several consecutive ones. The boundaries only affect load balancing: results do not
depend on the sample.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from cuadre.functions.dates import JSON_TIMESTAMP_OPTIONS
from cuadre.operators.keyed import evaluate_once, filter_by_keys

log = logging.getLogger(__name__)

GROUP = "_group"
SLICE = "_slice"
SPLIT = "_split"

# Together these cap the key sample collected to the driver, regardless of input size.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 24

# A key is hot if it fills about 1% of a slice. Only the most frequent are kept, so they can always be broadcast.
MAX_HOT_KEYS = 1_000
_HOT_DRAWS, _DRAWS_PER_SLICE = 10, 1_000


def slice_rows(spark: SparkSession) -> int:
    """Return the target maximum number of rows per slice."""
    return int(spark.conf.get("spark.cuadre.sliceRows", "1000000"))


def single_task_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a single task is faster than another distributed step."""
    return int(spark.conf.get("spark.cuadre.smallRows", "200000"))


@dataclass(frozen=True)
class Slices:
    """Range boundaries over (group, order), stored as a literal to stay consistent across scans and task retries."""

    key: Column
    cuts: Column
    count: int
    splits_groups: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``GROUP`` key, its ``SLICE`` number and a ``SPLIT`` flag for groups that span slices."""
        key = col("_sort_key")
        slice_id = col("_cuts_passed")
        df = df.withColumns({"_sort_key": self.key, "_cuts_passed": lit(0)})
        # Binary search over the boundaries, unrolled so that it stays within Spark's generated code.
        for bit in reversed(range((self.count - 1).bit_length())):
            candidate_id = slice_id + 2**bit
            next_id = when(
                get(self.cuts, candidate_id - 1) <= key, candidate_id
            ).otherwise(slice_id)
            df = df.withColumn("_cuts_passed", next_id)

        def is_within_group(boundary: Column) -> Column:
            return boundary["order"].isNotNull() & (boundary["group"] == key["group"])

        is_split = is_within_group(get(self.cuts, slice_id - 1)) | is_within_group(
            get(self.cuts, slice_id)
        )
        assigned = evaluate_once(
            df, **{GROUP: key["group"], SLICE: slice_id, SPLIT: is_split}
        )
        return assigned.drop("_sort_key", "_cuts_passed")


def plan_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    at_least: int | None = None,
    at_most: int | None = None,
) -> Slices:
    """Compute slice boundaries for an input of about ``size`` rows.

    Targets ``at_least`` slices (one per core by default), or more if they would be too large. ``at_most`` caps the
    slice count, so slices grow instead. ``order_by`` lists ascending sort keys, with nulls first.
    """
    spark = df.sparkSession
    num_slices = max(
        at_least or spark.sparkContext.defaultParallelism,
        math.ceil(size / slice_rows(spark)),
    )
    if (num_slices := min(num_slices, at_most or num_slices)) > MAX_SLICES:
        log.warning(
            "%d rows need more than %d slices; each will hold about %d",
            size,
            MAX_SLICES,
            size // MAX_SLICES,
        )
    key = struct(
        _key_struct(group_by or [lit(0)]).alias("group"),
        _key_struct(order_by).alias("order"),
    )
    keys = df.select(key.alias("key")).select("key.*")

    quantiles = _sampled_quantiles(keys, size, min(num_slices, MAX_SLICES, size))
    # A group containing only one boundary is no larger than two slices, so move that boundary to the group's start.
    split_groups = {
        group
        for group, n in Counter(group for group, _ in quantiles).items()
        if n > 1 or not group_by
    }
    bounds = [
        f'{{"group":{group},"order":{order if group in split_groups else "null"}}}'
        for group, order in quantiles
    ]
    literal = sort_array(
        from_json(
            lit(f"[{','.join(bounds)}]"), ArrayType(keys.schema), JSON_TIMESTAMP_OPTIONS
        )
    )
    return Slices(key, literal, len(bounds) + 1, splits_groups=bool(split_groups))


def filter_hot_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key is too frequent for one task: usually no keys, and at most ``MAX_HOT_KEYS``.

    Like slice boundaries, hot keys are estimated from a sample and only affect load balancing. Sampling costs an
    extra scan, so ``df`` should be materialized. A key containing a null is never hot.
    """
    sampled = (
        df.select(*key)
        .dropna()
        .sample(min(1.0, _DRAWS_PER_SLICE / slice_rows(df.sparkSession)), seed=0)
    )
    hot_keys = (
        sampled.groupBy(*key)
        .agg(F.count("*").alias("_draws"))
        .filter(col("_draws") >= _HOT_DRAWS)
    )
    return filter_by_keys(
        df,
        broadcast(hot_keys.orderBy(desc("_draws")).limit(MAX_HOT_KEYS).drop("_draws")),
    )


def _key_struct(columns: Sequence[Column | str]) -> Column:
    return struct(
        *(
            (col(c) if isinstance(c, str) else c).alias(f"k{i}")
            for i, c in enumerate(columns)
        )
    )


def _sampled_quantiles(
    keys: DataFrame, size: int, num_slices: int
) -> list[tuple[str, str]]:
    """Return the JSON-encoded (group, order) keys that divide a bounded sample into ``num_slices`` equal parts."""
    if num_slices <= 1:
        return []
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sampled = (
        keys.sample(min(1.0, sample_size / size), seed=0)
        .orderBy("group", "order")
        .limit(2 * sample_size)
    )
    # Arrow export lets one task sort the sample; ``collect`` would merge it on the driver once per input partition.
    table = sampled.select(
        [to_json(name, JSON_TIMESTAMP_OPTIONS).alias(name) for name in keys.columns]
    ).toArrow()
    if not len(table):
        return []
    quantiles = table.take([len(table) * i // num_slices for i in range(1, num_slices)])
    return [(key["group"], key["order"]) for key in quantiles.to_pylist()]
