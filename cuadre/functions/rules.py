"""Row-level business rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, concat, lit, when

from cuadre.functions.money import RATE_TYPE, is_null_or_non_positive
from cuadre.policy import Policy

EXECUTIVE_ROLE = "EJECUTIVO"
BUSY_STATUS = 503


def interest_rate(account_type: Column, policy: Policy) -> Column:
    """Return the interest rate per period, or null for non-interest-bearing account types."""
    rate = when(account_type == "ahorro", policy.savings_rate).when(
        account_type == "prestamo", policy.loan_rate
    )
    return rate.cast(RATE_TYPE)


def calculate_interest(balance: Column, rate: Column) -> Column:
    """Calculate one period's interest, rounded half up to cents. The cast prevents precision loss in the product."""
    return F.round(balance.cast("decimal(28,2)") * rate, 2)


def age_segment(age: Column) -> Column:
    return (
        when(age.isNull(), "sin informacion")
        .when(age < 30, "joven")
        .when(age < 60, "adulto")
        .otherwise("senior")
    )


def account_quality_note(account_type: Column, age: Column) -> Column:
    """Return a note for executives describing data quality issues in an account's source data."""
    return when(
        account_type == "desconocido", "tipo de cuenta no clasificado en el origen"
    ).when(age.isNull(), "edad ausente o fuera de rango en el origen")


def dispensing_error_code(amount: Column, policy: Policy) -> Column:
    """Return the first validation error code for an ATM withdrawal amount, or null if it can be dispensed."""
    return (
        when(is_null_or_non_positive(amount), "MONTO_INVALIDO")
        .when(amount % lit(policy.banknote) != 0, "MONTO_NO_DISPENSABLE")
        .when(amount > policy.withdrawal_cap, "SOBRE_TOPE")
    )


def request_error_code(origin: Column, destination: Column, amount: Column) -> Column:
    """Return the first stateless validation error code for a transfer request, or null if it is well formed."""
    return (
        when(is_null_or_non_positive(amount), "MONTO_INVALIDO")
        .when(origin.isNull() | destination.isNull(), "CUENTA_REQUERIDA")
        .when(origin == destination, "MISMA_CUENTA")
    )


def idempotency_key(origin: Column, client_key: Column) -> Column:
    """Build ``origin:key`` to avoid collisions between clients; null if the origin is null or the key is blank."""
    return when(
        client_key.rlike(r"[^\x00-\x20]"),
        concat(origin.cast("string"), lit(":"), client_key),
    )


def quota_id(account: Column, date: Column) -> Column:
    """Build a daily quota key, such as ``517:2024-08-30``."""
    return concat(account.cast("string"), lit(":"), date.cast("string"))


def access_decision() -> Column:
    """Evaluate access for a logged call: holders can use their own account; executives can read any, via web only."""
    has_executive_access = (
        (col("canal") == "web")
        & (col("recurso") != "transferir")
        & array_contains("roles_token", EXECUTIVE_ROLE)
    )
    return (
        when(col("usuario").isNull(), "SIN_TOKEN")
        .when(col("cuenta_id").isNull(), "DENEGADO")
        .when(col("cuenta_id") == col("cuenta_token"), "TITULAR")
        .when(has_executive_access, EXECUTIVE_ROLE)
        .otherwise("DENEGADO")
    )


def is_access_granted(decision: Column) -> Column:
    return decision.isin("TITULAR", EXECUTIVE_ROLE)


def is_failed_call(status: Column) -> Column:
    """Check for a missing response or server error. 503 (busy) is excluded, as it does not reflect service health."""
    return status.isNull() | ((status >= 500) & (status != BUSY_STATUS))


def is_slow_call(channel: Column, duration_ms: Column) -> Column:
    """Check whether latency exceeds one second for ATM calls or two seconds for other channels."""
    return coalesce(
        duration_ms > when(channel == "cajero", 1000).otherwise(2000), lit(False)
    )
