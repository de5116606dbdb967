"""Reports over accounts and their movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from cuadre.functions import rules
from cuadre.functions.dates import date_asc_sort_key
from cuadre.functions.money import TOTAL, total
from cuadre.operators import summaries
from cuadre.operators.keyed import union_by_name
from cuadre.operators.ordered import add_running_totals
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.layouts import ACCOUNT_TYPES, UNKNOWN_TYPE
from cuadre.sources.tables import read_for_account, read_table


def account_movement_history(
    spark: SparkSession, data_dir: str, account: int | None = None
) -> DataFrame:
    """Return movements with a running total by date (nulls last), for all known accounts or only ``account``."""
    movements = read_for_account(spark, data_dir, "movimiento_anual", account)
    increments = {"posicion": lit(1), "acumulado": zeroifnull("monto")}
    history = add_running_totals(
        movements, ["cuenta_id"], [date_asc_sort_key("fecha"), "id"], increments
    )
    matched = history.join(
        read_for_account(spark, data_dir, "cuenta", account), "cuenta_id", "left_semi"
    )
    return matched.select(
        "id",
        "cuenta_id",
        "posicion",
        "fecha",
        "tipo_transaccion",
        "monto",
        col("acumulado").cast(TOTAL),
    )


def top_balance_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account with the highest balance, breaking ties by lowest account id."""
    return (
        read_table(spark, data_dir, "cuenta")
        .filter(isnotnull("saldo_final"))
        .orderBy(desc("saldo_final"), "cuenta_id")
        .selectExpr(
            "cuenta_id",
            "nombre AS titular",
            "tipo AS tipo_cuenta",
            "saldo_final AS saldo",
        )
        .limit(1)
    )


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total movements of a valid type by account and year, by year and overall, with both net balance definitions."""
    movements = read_table(spark, data_dir, "movimiento_anual").dropna(
        subset=["cuenta_id", "fecha"]
    )
    statements = (
        movements.filter(summaries.movement_type().isNotNull())
        .groupBy("cuenta_id", year("fecha").alias("anio"))
        .agg(*summaries.totals_by_type(), count("*").alias("cantidad_movimientos"))
    )
    # The higher levels reuse the shuffle of the statements. A rollup would triple the rows before the shuffle and
    # would return no grand total for an empty table.
    aggs = [total(name).alias(name) for name in summaries.TYPE_TOTALS]
    aggs.append(
        coalesce(F.sum("cantidad_movimientos"), lit(0)).alias("cantidad_movimientos")
    )
    levels = {
        "CUENTA": statements,
        "ANIO": statements.groupBy("anio").agg(*aggs),
        "TOTAL": statements.agg(*aggs),
    }
    return union_by_name(
        df.withColumn("nivel", lit(level)) for level, df in levels.items()
    ).select(
        "nivel",
        "cuenta_id",
        "anio",
        *summaries.TYPE_TOTALS,
        (col("total_depositos") + col("total_retiros") + col("total_compras")).alias(
            "saldo_neto"
        ),
        summaries.web_net_balance().alias("saldo_neto_web"),
        "cantidad_movimientos",
    )


def portfolio_by_segment(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate balances, next period's interest and activity by account type and age segment."""
    profiles = summaries.build_account_profiles(
        read_table(spark, data_dir, "cuenta"),
        read_table(spark, data_dir, "movimiento_anual"),
    )
    account_type = col("tipo")
    balance = col("saldo_final")
    return profiles.groupBy(
        when(account_type.isin(*ACCOUNT_TYPES), account_type)
        .otherwise(UNKNOWN_TYPE)
        .alias("tipo"),
        rules.age_segment(col("edad")).alias("segmento_etario"),
    ).agg(
        count("*").alias("cuentas"),
        total(balance).alias("saldo_total"),
        total(
            rules.calculate_interest(
                balance, rules.interest_rate(account_type, policy)
            ),
            balance >= 0,
        ).alias("interes_proximo"),
        F.sum("cantidad_movimientos").alias("movimientos"),
        total("monto_movimientos").alias("monto_movimientos"),
        count_if(col("cantidad_movimientos") == 0).alias("cuentas_sin_movimientos"),
    )


def interest_projection(
    spark: SparkSession,
    data_dir: str,
    periods: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Project compound interest for each interest-bearing account, rounding to cents in every period."""
    accounts = (
        read_table(spark, data_dir, "cuenta")
        .filter(col("tipo").isin(*ACCOUNT_TYPES) & (col("saldo_final") >= 0))
        .select(
            "cuenta_id",
            rules.interest_rate(col("tipo"), policy).alias("tasa"),
            col("saldo_final").cast(TOTAL).alias("saldo_0"),
        )
    )
    balances = []
    for period in range(1, periods + 1):
        opening = col(f"saldo_{period - 1}")
        closing = col(f"saldo_{period}")
        accounts = accounts.withColumn(
            f"saldo_{period}",
            (opening + rules.calculate_interest(opening, col("tasa"))).cast(TOTAL),
        )
        balances.append(
            struct(
                lit(period).alias("periodo"),
                opening.alias("saldo_inicial"),
                closing.alias("saldo_final"),
            )
        )
    return accounts.select("cuenta_id", inline(array(*balances))).selectExpr(
        "cuenta_id",
        "periodo",
        "saldo_inicial",
        "saldo_final - saldo_inicial AS interes",
        "saldo_final",
    )


def unknown_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account ids referenced by calls, movements or transfer requests but missing from the account table."""
    calls = (
        read_table(spark, data_dir, "llamada")
        .select("llamada_id", "cuenta_id")
        .distinct()
    )
    roles = create_map(
        lit("como_origen"), "cuenta_origen", lit("como_destino"), "cuenta_destino"
    )
    references = union_by_name(
        [
            calls.select("cuenta_id", lit("llamadas").alias("uso")),
            read_table(spark, data_dir, "movimiento_anual").select(
                "cuenta_id", lit("movimientos").alias("uso"), "monto"
            ),
            read_table(spark, data_dir, "solicitud_transferencia").select(
                explode(roles).alias("uso", "cuenta_id")
            ),
        ]
    )

    def count_references(reference_type: str):
        return count_if(col("uso") == reference_type).alias(reference_type)

    return (
        references.filter(isnotnull("cuenta_id"))
        .groupBy("cuenta_id")
        .agg(
            count_references("llamadas"),
            count_references("movimientos"),
            total("monto").alias("monto_movimientos"),
            count_references("como_origen"),
            count_references("como_destino"),
        )
        .join(read_table(spark, data_dir, "cuenta"), "cuenta_id", "left_anti")
    )
