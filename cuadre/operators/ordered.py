"""Window functions for groups of any size, up to a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lag, lead, lit

from cuadre.operators.slices import (
    GROUP,
    SLICE,
    SPLIT,
    Slices,
    plan_slices,
    single_task_row_limit,
)


def _plan_slices_if_needed(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    row_count: int | None,
) -> Slices | None:
    """Return a slice plan for ``df``, or None if no group is too large for a regular window."""
    row_count = df.count() if row_count is None else row_count
    if group_by and row_count <= single_task_row_limit(df.sparkSession):
        return None
    slices = plan_slices(df, group_by, order, row_count)
    return slices if slices.splits_groups or not group_by else None


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    exprs: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``exprs`` with its cumulative sum within the group, including the current row.

    ``order`` must list ascending sort keys with no ties, and the expressions must not be null. Each slice of a large
    group is summed independently and then offset by the total of the preceding slices, so the rows are shuffled once.

    Computing the slices and their totals takes extra scans of the keys, so ``df`` should be materialized rather than
    the output of a shuffle. Pass ``row_count`` if it, or a tight upper bound, is known.
    """
    slices = _plan_slices_if_needed(df, group_by, order, row_count)
    if slices is None:
        window = (
            Window.partitionBy(*group_by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )

    sliced_df = slices.assign(df)
    preceding_slices = (
        Window.partitionBy(GROUP)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.filter(SPLIT)
        .groupBy(GROUP, SLICE)
        .agg(
            *(
                F.sum(F.sum(expr)).over(preceding_slices).alias(f"_before_{name}")
                for name, expr in exprs.items()
            )
        )
    )
    window = (
        Window.partitionBy(*group_by, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(expr).over(window) + coalesce(f"_before_{name}", lit(0))).alias(name)
        for name, expr in exprs.items()
    ]
    # Only the first and last group of a slice can be split, so at most 2 * MAX_SLICES rows are broadcast.
    joined_df = sliced_df.join(broadcast(offsets_df), [GROUP, SLICE], "left")
    return joined_df.repartitionById(slices.count, SLICE).select(*df.columns, *totals)


def add_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based row number within each group. If ``group_by`` is empty, number the whole table."""
    return add_running_totals(df, group_by, order, {name: lit(1)}, row_count)


def add_rolling_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    exprs: Mapping[str, Column],
    span: int,
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``exprs`` with its sum over the current row and the ``span - 1`` preceding rows.

    Most window frames fall within one slice. Those of a slice's first rows cross its boundary and are summed over the
    boundary rows: the first and last ``span - 1`` rows of every slice, which are few even if a group spans all slices.
    """

    def with_totals(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(1 - span, 0)
        )
        return input_df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )

    slices = _plan_slices_if_needed(df, group_by, order, row_count)
    if slices is None:
        return with_totals(df, group_by)

    slice_window = Window.partitionBy(*group_by, SLICE).orderBy(*order)
    flagged_df = (
        slices.assign(df)
        .repartitionById(slices.count, SLICE)
        .withColumns(
            {
                "_head": lag(SLICE, span - 1).over(slice_window).isNull(),
                "_tail": lead(SLICE, span - 1).over(slice_window).isNull(),
            }
        )
    )
    interior_df = with_totals(flagged_df, [*group_by, SLICE]).filter("NOT _head")
    boundary_df = with_totals(flagged_df.filter("_head OR _tail"), group_by).filter(
        "_head"
    )
    return interior_df.unionByName(boundary_df).select(*df.columns, *exprs)
