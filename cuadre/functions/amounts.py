"""Parsing and validation of amount strings.

Validation needs an amount's exact value, which may exceed the precision of any decimal type. Each amount is therefore
first converted to a *normalized string*: plain decimal notation without zero padding, such as ``-800.5`` or ``0``.
Two amounts are equal if and only if their normalized strings match. Rounding to cents happens afterwards.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    struct,
    transform,
    when,
)

from cuadre.functions.money import MONEY_TYPE, strip_trailing_zeros

_MAX_INTEGER_DIGITS = 15
_NUMBER_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"
_NORMALIZED_AMOUNT_PATTERN = (
    rf"^-?[1-9][0-9]{{0,{_MAX_INTEGER_DIGITS - 1}}}+(?:\.[0-9]*[1-9])?\z"
)

# Keep amounts such as 1E-999999999 in scientific notation to avoid expanding them into a gigabyte of zeros.
_MAX_LEADING_ZEROS = 10_000


def normalize_amount(text: Column) -> Column:
    """Normalize a number with optional sign, point and exponent; null if invalid or its magnitude is 10^15 or more."""
    # Use a single-element array so the parts are evaluated once rather than on every reference.
    normalized = transform(array(_to_scientific_parts(text)), _format_plain_decimal)[0]
    return when(text.rlike(_NORMALIZED_AMOUNT_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), normalized
    )


def _to_scientific_parts(number: Column) -> Column:
    """Parse a number into a struct representing ``<sign>0.<digits> * 10^<power>``. ``digits`` is empty for zero."""
    unpadded = regexp_replace(number, r"^[+\-0.]++|\.|[eE].*", "")
    exponent = when(
        number.rlike("[eE]"), regexp_extract(number, "[eE](.*)", 1).try_cast("int")
    ).otherwise(0)
    scale = length(regexp_extract(number, r"\.([0-9]*)", 1))
    return struct(
        when(number.startswith("-"), "-").otherwise("").alias("sign"),
        rtrim(unpadded, lit("0")).alias("digits"),
        (exponent.cast("bigint") + length(unpadded) - scale).alias("power"),
    )


def _format_plain_decimal(number: Column) -> Column:
    digits, power = number["digits"], number["power"]
    decimal_text = overlay(
        concat(digits, lit("0" * _MAX_INTEGER_DIGITS)),
        lit("."),
        power.cast("int") + 1,
        0,
    )
    magnitude = (
        when(
            power < -_MAX_LEADING_ZEROS,
            concat(lit("0."), digits, lit("E"), power.cast("string")),
        )
        .when(
            power <= 0, concat(lit("0."), repeat(lit("0"), -power.cast("int")), digits)
        )
        .when(power <= _MAX_INTEGER_DIGITS, strip_trailing_zeros(decimal_text))
    )
    return when(digits == "", "0").otherwise(concat(number["sign"], magnitude))


def to_money(normalized: Column) -> Column:
    """Cast a normalized amount to ``MONEY_TYPE``, rounding half up to cents."""
    return when(normalized.contains("E"), "0").otherwise(normalized).cast(MONEY_TYPE)


def is_zero(normalized: Column) -> Column:
    return normalized == "0"


def is_negative(normalized: Column) -> Column:
    return normalized.startswith("-")


def is_positive(normalized: Column) -> Column:
    return ~is_zero(normalized) & ~is_negative(normalized)


def exceeds_threshold(
    normalized: Column, rounded: Column, threshold: Decimal
) -> Column:
    """Check whether an amount exceeds a positive whole-cent threshold, even by a fraction of a cent."""
    truncated = regexp_extract(normalized, r"^-?[0-9]+(?:\.[0-9]{1,2})?", 0)
    was_rounded_down = (truncated != normalized) & (
        truncated.cast(MONEY_TYPE) == rounded
    )
    return (rounded > threshold) | ((rounded == threshold) & was_rounded_down)
