"""Standalone load steps that report their changes in detail. None applies a quality gate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct, when

from cuadre.jobs.loads import MOVEMENT_SCHEMA, TransactionsJob
from cuadre.operators import enrichment, summaries
from cuadre.operators.keyed import union_by_name
from cuadre.operators.ordered import add_row_number
from cuadre.operators.routing import parsed_columns, route_strict, filter_written
from cuadre.plans.ingest import materialize_written, read_written
from cuadre.session import run_concurrently
from cuadre.sinks.error_files import ErrorFiles
from cuadre.sinks.statement_report import StatementReport
from cuadre.sinks.tables import BatchLog
from cuadre.sources.deliveries import Deliveries
from cuadre.sources.layouts import LAYOUTS, MOVEMENTS, TRANSACTIONS, Layout
from cuadre.sources.legacy_files import read_lines
from cuadre.sources.tables import read_table, spread_for_parsing
from cuadre.storage import materialize, work_area


def dead_letter_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the rejected lines from all three exports to dead-letter files, then read them back."""
    area = work_area(spark, work_dir, "error-files")

    def write_errors(layout: Layout) -> DataFrame:
        error_files = ErrorFiles(area, layout.source)
        error_files.replace(route_strict(read_lines(spark, data_dir, layout), layout))
        return error_files.read().drop("registrado_en", "trabajador")

    return union_by_name(
        run_concurrently(spark, *(partial(write_errors, layout) for layout in LAYOUTS))
    )


def _load_job_and_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[TransactionsJob, DataFrame]:
    """Return the transaction job for a work area and its current ledger snapshot."""
    initial_df = read_table(spark, data_dir, "transaccion")
    job = TransactionsJob(work_area(spark, work_dir, "ledger"), initial=initial_df)
    return job, job.ledger.read() if job.ledger.exists() else initial_df


def _upsert_export(job: TransactionsJob, data_dir: str) -> DataFrame:
    """Upsert the valid transaction lines into the job's ledger and return them."""
    valid_df = materialize_written(job.area.spark, data_dir, TRANSACTIONS).rows
    job.store(valid_df)
    return valid_df


def ledger_upsert_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the transaction export into the ledger and report each id as inserted, updated or unchanged."""
    job, previous_df = _load_job_and_ledger(spark, data_dir, work_dir)
    value_cols = ("fecha", "monto", "tipo")
    incoming_df = (
        _upsert_export(job, data_dir)
        .groupBy("id")
        .agg(
            count("*").alias("lineas"),
            max_by(struct(*value_cols), "secuencia").alias("nuevo"),
        )
    )
    old, new = col("anterior"), col("nuevo")
    action = (
        when(old.isNull(), "INSERTADA")
        .when(old == new, "SIN_CAMBIO")
        .otherwise("ACTUALIZADA")
    )
    return incoming_df.join(
        previous_df.select("id", struct(*value_cols).alias("anterior")), "id", "left"
    ).select(
        "id",
        action.alias("accion"),
        "lineas",
        "nuevo.*",
        *(old[name].alias(f"{name}_anterior") for name in value_cols),
    )


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the daily summary after a ledger load and report the changes for each day.

    If a correction moves a day's only remaining transaction to another date, that day keeps its stale metrics and is
    marked HUERFANO (orphaned).
    """
    job, ledger_df = _load_job_and_ledger(spark, data_dir, work_dir)
    baseline_df = (
        job.current_days()
        if job.ledger.exists()
        else summaries.summarise_days(ledger_df)
    )
    run_concurrently(
        spark,
        lambda: job.store_days(baseline_df),
        lambda: _upsert_export(job, data_dir),
    )
    metric_cols = ("total_debitos", "total_creditos", "cantidad_transacciones")
    previous_df = job.summary.read().select(
        "fecha", struct(*metric_cols).alias("anterior")
    )
    current_df = materialize(job.current_days()).rows
    job.store_days(current_df)

    action = (
        when(isnull("anterior"), "NUEVO")
        .when(isnull("vigente"), "HUERFANO")
        .when(col("anterior") == struct(*metric_cols), "IGUAL")
        .otherwise("CAMBIADO")
    )
    return (
        job.summary.read()
        .join(previous_df, "fecha", "left")
        .join(current_df.select("fecha", lit(True).alias("vigente")), "fecha", "left")
        .select(
            "fecha",
            action.alias("accion"),
            *metric_cols,
            col("anterior.cantidad_transacciones").alias("cantidad_anterior"),
        )
    )


def movement_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, delivery: int = 0
) -> DataFrame:
    """Append the movement export to the movement table with sequential ids and return the delivery's stored rows.

    Reruns in the same work area are incremental and append only new lines. Use a different ``delivery`` number for a
    separate export whose line numbering restarts.
    """
    area = work_area(spark, work_dir, "movements")
    table = BatchLog(area / "movimiento_anual", f"secuencia bigint, {MOVEMENT_SCHEMA}")

    def get_max_id() -> int:
        table.start_from(read_table(spark, data_dir, "movimiento_anual"))
        return table.read().agg(F.max("id")).first()[0] or 0

    def parse_and_assign_ids(lines_df: DataFrame) -> DataFrame:
        routed_df = route_strict(
            spread_for_parsing(lines_df, data_dir, MOVEMENTS.source), MOVEMENTS
        )
        parsed, max_id = run_concurrently(
            spark,
            lambda: materialize(
                filter_written(routed_df).select(parsed_columns(MOVEMENTS))
            ),
            get_max_id,
        )
        numbered_df = add_row_number(parsed.rows, [], ["secuencia"], "id", parsed.size)
        return enrichment.add_sign_notes(numbered_df).withColumn(
            "id", col("id") + max_id
        )

    for batch_number, lines_df in Deliveries(
        area / f"entrega-{delivery}", data_dir, MOVEMENTS.source
    ).unfinished():
        table.append(
            delivery << 32 | batch_number, partial(parse_and_assign_ids, lines_df)
        )
    return table.scan(
        [batch for batch in table.batches() if batch >> 32 == delivery]
    ).drop("batch", "descripcion")


def annual_report_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the annual statement report directly from the movement export and return its numbered lines."""
    movements_df = enrichment.add_sign_notes(read_written(spark, data_dir, MOVEMENTS))
    report = StatementReport(summaries.build_annual_statements(movements_df))
    report.write(work_area(spark, work_dir, "annual-report"))
    return report.lines()
