"""Load an export in contiguous, independently checkpointed ranges, so a restart reruns only incomplete ranges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuadre.operators.keyed import union_by_name
from cuadre.operators.ordered import add_row_number
from cuadre.operators.quality import LoadCounts, load_counters
from cuadre.operators.routing import drop_headers, route_strict, filter_written
from cuadre.policy import DEFAULT_POLICY
from cuadre.session import run_concurrently
from cuadre.sinks.error_files import ErrorFiles
from cuadre.sinks.tables import Table
from cuadre.sources.layouts import LAYOUTS, Layout
from cuadre.sources.tables import create_single_row_df, read_table
from cuadre.storage import Folder, materialize, work_area

_CHECKPOINT_SCHEMA = """
    fuente string, particion string, inicio bigint, fin bigint, escritas bigint, filtradas bigint, descartadas bigint"""


def split_into_balanced_ranges(lines: int, wanted: int) -> list[range]:
    """Split line numbers into ranges whose sizes differ by at most one, largest first.

    The number of ranges is ``wanted``, capped at the line count, with a minimum of one.
    """
    num_ranges = max(1, min(wanted, lines))
    base_size, remainder = divmod(lines, num_ranges)
    offsets = [i * base_size + min(i, remainder) for i in range(num_ranges + 1)]
    return [range(start, end) for start, end in zip(offsets, offsets[1:])]


def load_in_ranges(
    lines: DataFrame, layout: Layout, area: Folder, wanted: int = 3
) -> DataFrame:
    """Load the incomplete ranges of an export and return the checkpoint rows of all ranges.

    A range is the unit of restart, not of parallelism: each runs as a separate Spark job. Only the sequence numbers
    are shuffled to find the range boundaries; lines are then selected by a predicate pushed down to the scan.
    """
    sequence_df = drop_headers(lines).select("secuencia")
    line_count = sequence_df.count()
    ranges = split_into_balanced_ranges(line_count, wanted)
    is_range_start = (col("line") - 1).isin(
        [line_range.start for line_range in ranges[1:]]
    )
    range_starts = add_row_number(
        sequence_df, [], ["secuencia"], "line", line_count
    ).filter(is_range_start)
    splits = sorted(row.secuencia for row in range_starts.collect())

    def load_partition(
        index: int, lower_bound: int | None, upper_bound: int | None
    ) -> DataFrame:
        range_df = (
            lines
            if lower_bound is None
            else lines.filter(col("secuencia") >= lower_bound)
        )
        range_df = (
            range_df
            if upper_bound is None
            else range_df.filter(col("secuencia") < upper_bound)
        )
        return _load_range(
            range_df,
            layout,
            area / f"particion{index}",
            f"particion{index}",
            ranges[index],
        )

    tasks = (
        partial(load_partition, i, *bounds)
        for i, bounds in enumerate(zip([None, *splits], [*splits, None]))
    )
    return union_by_name(run_concurrently(area.spark, *tasks))


def _load_range(
    lines: DataFrame, layout: Layout, area: Folder, name: str, line_range: range
) -> DataFrame:
    """Write a range's typed rows and error files, then the checkpoint that marks it as complete."""
    checkpoint = Table(area / "terminada", _CHECKPOINT_SCHEMA)
    if not checkpoint.exists():
        routed_df = route_strict(lines, layout).select(
            *lines.columns, "desenlace", "etapa", "campo", "motivo", *layout.fields
        )
        routed = materialize(routed_df, **load_counters(DEFAULT_POLICY))
        counts = LoadCounts(**routed.metrics)
        typed_df = filter_written(routed.rows).select("secuencia", *layout.fields)
        run_concurrently(
            area.spark,
            lambda: Table(area / "escritas", typed_df.schema).replace(typed_df),
            lambda: ErrorFiles(area, layout.source).replace(routed.rows),
        )
        metrics = {
            "escritas": counts.escritas,
            "filtradas": counts.filtradas,
            "descartadas": counts.descartadas,
        }
        metadata = {
            "fuente": layout.source,
            "particion": name,
            "inicio": line_range.start,
            "fin": line_range.stop,
        }
        checkpoint.replace(create_single_row_df(area.spark, metadata | metrics))
    return checkpoint.read()


def job_partitioned_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, ranges: int = 3
) -> DataFrame:
    """Load all three exports in balanced ranges and return each range's bounds and counts."""
    area = work_area(spark, work_dir, "partitioned-load")
    tasks = (
        partial(
            load_in_ranges,
            read_table(spark, data_dir, layout.source),
            layout,
            area / layout.source,
            ranges,
        )
        for layout in LAYOUTS
    )
    return union_by_name(run_concurrently(spark, *tasks))
