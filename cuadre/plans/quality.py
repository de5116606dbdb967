"""Data quality reports on the legacy exports, highlighting issues to fix in the source system."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    isnotnull,
    lit,
    when,
)

from cuadre.functions import dates
from cuadre.functions.money import total
from cuadre.operators.keyed import union_by_name
from cuadre.operators.ordered import add_row_number
from cuadre.operators.quality import load_counters
from cuadre.operators.routing import (
    DISCARDED,
    FIELD_COUNT,
    filter_discarded,
    raw,
    route_lenient,
    route_strict,
    split_fields,
)
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.layouts import LAYOUTS, MOVEMENTS, TRANSACTIONS, Layout
from cuadre.sources.legacy_files import read_lines
from cuadre.sources.tables import read_table
from cuadre.storage import materialize

PER_FILE_POLICY = replace(DEFAULT_POLICY, skip_limit=900)


def _read_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict parsing outcome of every data line in the three exports."""
    return union_by_name(
        route_strict(read_lines(spark, data_dir, layout), layout).select(
            lit(layout.source).alias("fuente"),
            "archivo",
            "secuencia",
            "desenlace",
            "etapa",
            "campo",
        )
        for layout in LAYOUTS
    )


def error_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discarded lines by source, stage and failed check, with their share of the source's data lines."""
    per_file = (
        _read_line_outcomes(spark, data_dir)
        .groupBy("fuente", "etapa", "campo", "archivo")
        .agg(count("*").alias("lineas"), F.min("secuencia").alias("primera"))
    )
    per_check = per_file.groupBy("fuente", "etapa", "campo").agg(
        F.sum("lineas").alias("lineas"),
        count("*").alias("archivos"),
        F.min("primera").alias("primera_secuencia"),
    )
    share = col("lineas") / F.sum("lineas").over(Window.partitionBy("fuente"))
    return per_check.withColumn("proporcion", share).filter(isnotnull("etapa"))


def step_metrics(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Dry-run the three loads and return the counters and quality gate result for each export with data lines."""
    counters = [counter.alias(name) for name, counter in load_counters(policy).items()]
    return _read_line_outcomes(spark, data_dir).groupBy("fuente").agg(*counters)


def quality_gate_by_file(
    spark: SparkSession, data_dir: str, policy: Policy = PER_FILE_POLICY
) -> DataFrame:
    """Return each file's counters and quality gate result. ``aborta_en`` is the line that exceeds the skip limit."""
    outcomes = materialize(
        _read_line_outcomes(spark, data_dir).drop("campo"),
        bad=count_if(col("desenlace") == DISCARDED),
    )
    headers = [
        read_table(spark, data_dir, layout.source)
        .filter("linea = 1")
        .withColumn("fuente", lit(layout.source))
        for layout in LAYOUTS
    ]
    file_key = ["fuente", "archivo"]
    counters = [counter.alias(name) for name, counter in load_counters(policy).items()]
    first_over_limit = (
        add_row_number(
            filter_discarded(outcomes.rows),
            file_key,
            ["secuencia"],
            "skips",
            outcomes.metrics["bad"],
        )
        .filter(col("skips") - 1 == lit(policy.skip_limit))
        .select(*file_key, col("secuencia").alias("aborta_en"))
    )
    return (
        union_by_name([outcomes.rows, *headers])
        .groupBy(*file_key)
        .agg(*counters)
        .join(first_over_limit, file_key, "left")
    )


def date_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in use, counting dates clamped to month end and ambiguous dates parsed day-first."""

    def read_raw_dates(layout: Layout) -> DataFrame:
        fields = split_fields(read_lines(spark, data_dir, layout), layout)
        well_formed = fields.filter(col(FIELD_COUNT) == len(layout.fields))
        return well_formed.select(
            lit(layout.source).alias("fuente"), raw("fecha").alias("texto")
        )

    raw_date = col("texto")
    parsed_date = col("fecha")
    raw_day = when(parsed_date.isNotNull(), dates.extract_raw_day(raw_date))
    return (
        union_by_name(read_raw_dates(layout) for layout in (TRANSACTIONS, MOVEMENTS))
        .withColumn("fecha", dates.parse_date(raw_date))
        .groupBy("fuente", dates.detect_date_format(raw_date).alias("formato"))
        .agg(
            count("*").alias("lineas"),
            count(parsed_date).alias("validas"),
            count_if(raw_day != dayofmonth(parsed_date)).alias("ajustadas"),
            count_if(dates.is_day_first(raw_date) & (raw_day <= 12)).alias("ambiguas"),
            F.min(parsed_date).alias("primera"),
            F.max(parsed_date).alias("ultima"),
        )
    )


def loader_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient outcomes for the same lines, with the total amount the lenient load accepts."""

    def parse_in_both_modes(layout: Layout) -> DataFrame:
        strict = route_strict(read_lines(spark, data_dir, layout), layout).select(
            "linea",
            "contenido",
            col("desenlace").alias("estricto"),
            coalesce("campo", lit("ninguno")).alias("campo"),
        )
        return route_lenient(strict, layout).select(
            lit(layout.source).alias("fuente"),
            "estricto",
            "campo",
            col("desenlace").alias("tolerante"),
            col(layout.amount).alias("monto"),
        )

    return (
        union_by_name(parse_in_both_modes(layout) for layout in LAYOUTS)
        .groupBy("fuente", "estricto", "campo", "tolerante")
        .agg(count("*").alias("lineas"), total("monto").alias("monto_conservado"))
    )
