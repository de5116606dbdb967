"""Audit reports over the ATM log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from cuadre.functions.dates import business_date, micros_between
from cuadre.functions.money import total
from cuadre.functions.rules import dispensing_error_code
from cuadre.operators import atm
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.tables import read_table


def atm_rule_breakdown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate withdrawal requests by terminal, business date and the dispensing rule they violate, if any."""
    result_code = coalesce(
        dispensing_error_code(col("monto"), policy), lit("DISPENSABLE")
    )
    return (
        read_table(spark, data_dir, "operacion_cajero")
        .filter(col("tipo") == atm.WITHDRAWAL)
        .select(
            "operacion_id",
            "terminal",
            business_date("ocurrido_en").alias("fecha"),
            "monto",
        )
        .distinct()
        .groupBy("terminal", "fecha", result_code.alias("codigo"))
        .agg(count("*").alias("solicitudes"), total("monto").alias("monto_total"))
    )


def atm_session_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check whether each request came from its session's terminal while the session was active."""
    return atm.join_requests_to_sessions(
        read_table(spark, data_dir, "operacion_cajero")
    ).select(
        "operacion_id",
        atm.session_state(policy).alias("estado"),
        "cuenta_id",
        micros_between("abierta_en", "ocurrido_en").alias("transcurrido_us"),
    )


def settle_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorise or decline each withdrawal against its account's running balance.

    A declined withdrawal does not reduce the balance, so later ones may still be authorised.
    """
    return atm.authorise_withdrawals(
        read_table(spark, data_dir, "operacion_cajero"),
        read_table(spark, data_dir, "cuenta"),
    )
