"""Views of the bank-wide ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cuadre.functions.money import format_pesos
from cuadre.operators import paging
from cuadre.operators.keyed import top_n_rows
from cuadre.operators.summaries import summarise_days
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.layouts import UNKNOWN_TYPE
from cuadre.sources.tables import read_table


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored ledger by day: debit and credit totals, transaction count and flagged anomaly count."""
    return summarise_days(read_table(spark, data_dir, "transaccion"))


def latest_transactions(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the latest stored transactions, with null dates last and ties broken by ascending id."""
    return top_n_rows(
        read_table(spark, data_dir, "transaccion"), paging.ledger_order(), count
    )


def _read_period(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    return read_table(spark, data_dir, "transaccion").filter(
        col("fecha").between(first_day, last_day)
    )


def _apply_web_presentation(pages: DataFrame, policy: Policy) -> DataFrame:
    """Format rows for the web channel, reapplying the anomaly threshold as older loads left large amounts unflagged."""
    exceeds_threshold = coalesce(col("monto") > policy.anomaly_threshold, lit(False))
    return pages.select(
        "id",
        "pagina",
        "posicion",
        "fecha",
        "monto",
        format_pesos(col("monto")).alias("monto_formateado"),
        "tipo",
        (col("anomalia") | exceeds_threshold).alias("anomalia"),
        col("tipo").eqNullSafe(UNKNOWN_TYPE).alias("tipo_desconocido"),
        "total_paginas",
        "hay_siguiente",
    )


def web_ledger_export(
    spark: SparkSession,
    data_dir: str,
    first_day: date = paging.DEFAULT_FIRST_DAY,
    last_day: date = paging.DEFAULT_LAST_DAY,
    page_size: int = paging.DEFAULT_PAGE_SIZE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return all transactions in a date range in web format, with their page number and position on the page."""
    return _apply_web_presentation(
        paging.paginate(_read_period(spark, data_dir, first_day, last_day), page_size),
        policy,
    )


def ledger_page(
    spark: SparkSession,
    data_dir: str,
    first_day: date = paging.DEFAULT_FIRST_DAY,
    last_day: date = paging.DEFAULT_LAST_DAY,
    page: int = 0,
    page_size: int = paging.DEFAULT_PAGE_SIZE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one page of the transactions in a date range in web format, with the total page count."""
    return _apply_web_presentation(
        paging.get_page(
            _read_period(spark, data_dir, first_day, last_day), page, page_size
        ),
        policy,
    )


def web_ledger_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged call for a ledger page, using defaults for missing query parameters."""
    defaults = {
        "desde": paging.DEFAULT_FIRST_DAY,
        "hasta": paging.DEFAULT_LAST_DAY,
        "pagina": 0,
        "tamano": paging.DEFAULT_PAGE_SIZE,
    }
    parameters = [
        coalesce(col("consulta")[name], lit(value)).alias(name)
        for name, value in defaults.items()
    ]
    calls = read_table(spark, data_dir, "llamada").filter(
        col("recurso") == "transacciones"
    )
    responses = paging.build_page_responses(
        calls.select("llamada_id", *parameters).distinct(),
        read_table(spark, data_dir, "transaccion"),
    )
    return responses.select(
        "llamada_id",
        "pagina",
        "tamano",
        "total_elementos",
        "total_paginas",
        "hay_siguiente",
        "ids",
    )
