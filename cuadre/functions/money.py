"""Monetary arithmetic and formatting. All amounts are decimals and round half up."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    rtrim,
    when,
)

MONEY_TYPE = "decimal(19,2)"
TOTAL = "decimal(38,2)"
RATE_TYPE = "decimal(9,6)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the ``TOTAL`` type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts in rows matching ``where``, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return amount_or_zero(F.sum(amount if where is None else when(where, amount)))


def mean_amount(amount_sum: Column, count: Column) -> Column:
    """Return ``amount_sum / count`` rounded half up to cents, or 0 when ``count`` is 0 or null.

    Uses integer arithmetic because Spark's decimal division rounds to six places first, risking double rounding.
    """
    numerator = F.abs(amount_sum) * 200 + count
    magnitude = (numerator - numerator % (count * 2)) / (count * 200)
    return (
        when(count > 0, when(amount_sum < 0, -magnitude).otherwise(magnitude))
        .otherwise(0)
        .cast(MONEY_TYPE)
    )


def to_cents(amount: Column | Decimal) -> Column:
    """Convert an amount to a whole number of cents."""
    return (lit(amount) * 100).cast("decimal(38,0)")


def is_null_or_non_positive(amount: Column) -> Column:
    """Check whether an amount is null, zero or negative."""
    return amount.isNull() | (amount <= 0)


def strip_trailing_zeros(number: Column) -> Column:
    """Format a number without trailing decimal zeros: ``800.50`` becomes ``800.5`` and ``800.00`` becomes ``800``."""
    text = number.cast("string")
    return when(text.contains("."), rtrim(rtrim(text, lit("0")), lit("."))).otherwise(
        text
    )


def format_pesos(amount: Column) -> Column:
    """Format as whole pesos with dots as thousands separators, such as ``$4.650`` or ``$-1.200``; ``-`` for null."""
    formatted = replace(format_number(F.round(amount, 0), 0), lit(","), lit("."))
    return coalesce(concat(lit("$"), formatted), lit("-"))
