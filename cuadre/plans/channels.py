"""Account data in each channel's response format, computed in batch for all account holders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnull, lit, struct, when

from cuadre.functions import rules
from cuadre.functions.money import format_pesos
from cuadre.operators import summaries
from cuadre.operators.keyed import join_lookup, filter_by_keys, union_by_name
from cuadre.operators.ordered import add_row_number
from cuadre.sinks.tables import Table
from cuadre.sources.tables import SCHEMAS, read_for_account, read_table
from cuadre.storage import materialize_table, work_area

CURRENCY = "CLP"


def web_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all accounts for executives, with balance, age segment, movement statistics and a data-quality note."""
    profiles = summaries.build_account_profiles(
        read_table(spark, data_dir, "cuenta"),
        read_table(spark, data_dir, "movimiento_anual"),
    )
    return profiles.select(
        "cuenta_id",
        col("nombre").alias("titular"),
        col("tipo").alias("tipo_cuenta"),
        col("saldo_final").alias("saldo"),
        format_pesos(col("saldo_final")).alias("saldo_formateado"),
        "edad",
        rules.age_segment(col("edad")).alias("segmento_etario"),
        "cantidad_movimientos",
        "total_depositos",
        "total_retiros",
        "monto_promedio",
        rules.account_quality_note(col("tipo"), col("edad")).alias(
            "observacion_calidad"
        ),
    )


def _read_web_calls(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    """Read deduplicated web calls for a resource. ``visible`` is the requested account id, or null if unauthorized."""
    return (
        read_table(spark, data_dir, "llamada")
        .filter((col("canal") == "web") & (col("recurso") == resource))
        .select("llamada_id", "cuenta_id", rules.access_decision().alias("decision"))
        .distinct()
        .withColumn(
            "visible", when(rules.is_access_granted(col("decision")), col("cuenta_id"))
        )
    )


def _filter_visible_accounts(
    accounts: DataFrame, movements: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accounts requested by at least one authorized call, and their movements."""
    visible_accounts = materialize_table(
        filter_by_keys(accounts, calls.select(col("visible").alias("cuenta_id")))
    ).rows
    return visible_accounts, join_lookup(
        movements, visible_accounts.select("cuenta_id"), ["cuenta_id"], "left_semi"
    )


def _build_responses(calls: DataFrame, account_data: DataFrame) -> DataFrame:
    """Join each call to ``account_data`` and add its HTTP status. Unauthorized calls reveal nothing about the account."""
    status = (
        when(col("decision") == "SIN_TOKEN", 401)
        .when(isnull("visible"), 403)
        .when(isnull("cantidad_movimientos"), 404)
        .otherwise(200)
    )
    responses = join_lookup(
        calls, account_data.withColumnRenamed("cuenta_id", "visible"), ["visible"]
    )
    return responses.select(
        "llamada_id", "cuenta_id", status.alias("estado"), *account_data.columns[1:]
    )


def web_account_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged web call for account details. Unauthorized calls get no account data."""
    calls = _read_web_calls(spark, data_dir, "detalle")
    accounts, movements = _filter_visible_accounts(
        read_table(spark, data_dir, "cuenta"),
        read_table(spark, data_dir, "movimiento_anual"),
        calls,
    )
    details = (
        summaries.build_account_profiles(accounts, movements)
        .join(
            summaries.collect_recent_movements(movements, col("id"), "recientes"),
            "cuenta_id",
            "left",
        )
        .select(
            "cuenta_id",
            col("nombre").alias("titular"),
            col("saldo_final").alias("saldo"),
            "cantidad_movimientos",
            coalesce("recientes", array()).alias("recientes"),
        )
    )
    return _build_responses(calls, details)


def _read_year(
    spark: SparkSession, data_dir: str, year: int, account: int | None
) -> tuple[DataFrame, DataFrame]:
    accounts, movements = (
        read_for_account(spark, data_dir, name, account)
        for name in ("cuenta", "movimiento_anual")
    )
    return accounts, movements.filter(
        col("fecha").between(date(year, 1, 1), date(year, 12, 31))
    )


def _statement_headers(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    return summaries.build_account_profiles(accounts, movements).select(
        "cuenta_id",
        col("nombre").alias("titular"),
        *summaries.TYPE_TOTALS,
        summaries.web_net_balance().alias("saldo_neto"),
        "cantidad_movimientos",
    )


def web_statement_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    year: int = 2024,
    account: int | None = None,
) -> DataFrame:
    """Build the response to each logged web call for an annual statement, optionally filtered to one account.

    The returned accounts' movements are written once, in statement order, to ``movimiento_servido`` in the work area.
    """
    calls = _read_web_calls(spark, data_dir, "estado_anual")
    if account is not None:
        calls = calls.filter(col("cuenta_id") == account)
    accounts, movements = _filter_visible_accounts(
        *_read_year(spark, data_dir, year, account), calls
    )
    movements_table = Table(
        work_area(spark, work_dir, "statements") / "movimiento_servido",
        SCHEMAS["movimiento_anual"],
    )
    movements_table.replace(movements.orderBy("cuenta_id", "fecha", "id"))
    return _build_responses(calls, _statement_headers(accounts, movements_table.read()))


def web_annual_statement(
    spark: SparkSession, data_dir: str, year: int = 2024, account: int | None = None
) -> DataFrame:
    """Build annual statements for one or all accounts, with one row per movement and the statement totals on each row.

    An account without movements in the year gets one row with ``posicion`` 0.
    """
    accounts, movements = _read_year(spark, data_dir, year, account)
    headers = materialize_table(_statement_headers(accounts, movements)).rows
    line_items = join_lookup(
        add_row_number(movements, ["cuenta_id"], ["fecha", "id"], "posicion"),
        headers,
        ["cuenta_id"],
        "inner",
    )
    empty_statements = headers.filter("cantidad_movimientos = 0").withColumn(
        "posicion", lit(0)
    )
    return union_by_name([line_items, empty_statements]).select(
        "cuenta_id",
        "posicion",
        *headers.columns[1:],
        col("id").alias("movimiento_id"),
        "fecha",
        col("tipo_transaccion").alias("transaccion"),
        "monto",
        "descripcion",
    )


def mobile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mobile summary for each account: balance, currency and the five latest movements."""
    movement_struct = struct("fecha", "monto", col("tipo_transaccion").alias("tipo"))
    recent_movements = summaries.collect_recent_movements(
        read_table(spark, data_dir, "movimiento_anual"), movement_struct, "ultimos"
    )
    return (
        read_table(spark, data_dir, "cuenta")
        .join(recent_movements, "cuenta_id", "left")
        .select(
            "cuenta_id",
            col("saldo_final").alias("saldo"),
            lit(CURRENCY).alias("moneda"),
            coalesce("ultimos", array()).alias("ultimos"),
        )
    )
