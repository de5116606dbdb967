"""Partition the pairwise comparisons within each group into tiles that each fit in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cuadre.operators.keyed import join_lookup


def assign_tiles(
    df: DataFrame, probes_per_tile: int, candidates_per_tile: int
) -> DataFrame:
    """Replicate ``(group, member, probe)`` rows across tiles, returning ``(group, tile, member, probe)``.

    Every member is emitted as a candidate (``probe`` false), and those flagged ``probe`` also as a probe. Each
    probe-candidate pair in a group shares exactly one tile, and the per-tile limits hold approximately, regardless of
    group size. Groups without a probe are dropped.
    """
    grids = df.groupBy("group").agg(
        ceil(count_if("probe") / probes_per_tile).alias("height"),
        ceil(count("*") / candidates_per_tile).alias("width"),
    )
    height = col("height")
    width = col("width")
    salt = xxhash64("member")

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            (row * width + column).alias("tile"), lit(is_probe).alias("probe")
        )

    candidate_tiles = transform(
        sequence(lit(0), height - 1),
        lambda row: assign_tile(row, pmod(salt, width), False),
    )
    probe_tiles = transform(
        sequence(lit(0), width - 1),
        lambda column: assign_tile(pmod(salt, height), column, True),
    )
    tiles = when(col("probe"), concat(candidate_tiles, probe_tiles)).otherwise(
        candidate_tiles
    )
    return join_lookup(df, grids.filter(height > 0), ["group"], "inner").select(
        "group", "member", inline(tiles)
    )
