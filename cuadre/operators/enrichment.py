"""Enrich parsed lines with anomaly flags, interest and review notes, and deduplicate them by key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    when,
)

from cuadre.functions import amounts, rules
from cuadre.functions.money import MONEY_TYPE
from cuadre.functions.text import join_notes, match_allowed_value
from cuadre.operators.keyed import top_n_per_key, join_lookup
from cuadre.operators.routing import EXACT_AMOUNT, raw
from cuadre.operators.slices import filter_hot_key_rows
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.layouts import ACCOUNT_TYPES, TRANSACTION_TYPES, UNKNOWN_TYPE

# Lines that match on these columns describe the same transaction or account.
TRANSACTION_DEDUP_KEY = ("fecha", EXACT_AMOUNT, "tipo")
ACCOUNT_DEDUP_KEY = ("nombre", "saldo", "edad", "tipo")

_MAX_PLAUSIBLE_AGE = 120


def keep_latest_per_key(lines: DataFrame, key: str) -> DataFrame:
    return top_n_per_key(lines, [key], [desc("secuencia")])


def mark_duplicates(
    lines: DataFrame, dedup_key: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``duplicado_de``: the id of the earliest line with the same ``dedup_key``, if it differs from this line's.

    Needs one shuffle. The few hot keys get their first id from an aggregate instead, and their lines are salted
    across all tasks, as are lines with a null in the key, which never match. ``lines`` should be materialized.
    """
    first_id = min_by(id_col, "secuencia")
    min_id = F.min(id_col)
    max_id = F.max(id_col)
    hot_keys_df = (
        filter_hot_key_rows(lines, dedup_key)
        .groupBy(*dedup_key)
        .agg(
            when(min_id < max_id, first_id).alias("duplicado_de"),
            lit(True).alias("_hot"),
        )
    )
    salted = reduce(or_, map(isnull, dedup_key), isnotnull("_hot"))
    window = Window.partitionBy(*dedup_key, when(salted, col("secuencia")))
    dup_of = when(salted, col("duplicado_de")).when(
        min_id.over(window) < max_id.over(window), first_id.over(window)
    )
    marked_df = (
        join_lookup(lines, broadcast(hot_keys_df), dedup_key)
        .withColumn("duplicado_de", dup_of)
        .drop("_hot")
    )
    return marked_df.withColumn("duplicado_de", nullif("duplicado_de", id_col))


def flag_anomalies(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``duplicado_de``, ``anomalia`` and ``motivo_anomalia`` to ``WRITTEN`` transaction lines.

    Lines count as duplicates only if they also match on the ``within`` columns.
    """
    threshold = policy.anomaly_threshold
    is_duplicate = col("duplicado_de").isNotNull()
    is_high_amount = col("_high_text").isNotNull()
    duplicate_reason = concat(
        lit("posible duplicado de ("),
        concat_ws("|", *TRANSACTION_DEDUP_KEY),
        when(is_high_amount, f") y monto sobre el umbral {threshold}").otherwise(")"),
    )
    high_amount_reason = concat(
        lit("monto "), col("_high_text"), lit(f" supera el umbral {threshold}")
    )
    # Only the exact amount needs shuffling: the rounded one is derived from it, and only high amounts need raw text.
    high_text = when(
        amounts.exceeds_threshold(col(EXACT_AMOUNT), col("monto"), threshold),
        raw("monto"),
    )
    marked_df = mark_duplicates(
        transactions.withColumn("_high_text", high_text),
        [*TRANSACTION_DEDUP_KEY, *within],
        "id",
    )
    return marked_df.withColumns(
        {
            "monto": amounts.to_money(col(EXACT_AMOUNT)),
            "anomalia": is_duplicate | is_high_amount,
            "motivo_anomalia": when(is_duplicate, duplicate_reason).when(
                is_high_amount, high_amount_reason
            ),
        }
    ).drop("_high_text")


def add_review_notes(accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``duplicado_de`` and ``observacion`` to ``WRITTEN`` account lines."""
    dup_of = col("duplicado_de").cast("string")
    age = col("edad")
    age_note = concat(
        lit("edad "),
        age.cast("string"),
        lit(f" alcanza el limite de revision ({policy.review_age})"),
    )
    key_values = concat_ws("|", *ACCOUNT_DEDUP_KEY)
    notes = join_notes(
        concat(
            lit("posible duplicado de la cuenta "),
            dup_of,
            lit(" ("),
            key_values,
            lit(")"),
        ),
        when(col("saldo") == 0, "saldo inicial en cero, interes 0"),
        when(age >= policy.review_age, age_note),
    )
    return mark_duplicates(accounts, ACCOUNT_DEDUP_KEY, "cuenta_id").withColumn(
        "observacion", notes
    )


def add_interest(accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the rate, the interest and the opening and closing balances to ``WRITTEN`` account lines."""
    rate = rules.interest_rate(col("tipo"), policy)
    interest = rules.calculate_interest(col("saldo"), rate)
    return accounts.withColumns(
        {
            "saldo_inicial": col("saldo"),
            "tasa_aplicada": rate,
            "interes_calculado": interest.cast(MONEY_TYPE),
            "saldo_final": (col("saldo") + interest).cast(MONEY_TYPE),
        }
    )


def add_sign_notes(movements: DataFrame) -> DataFrame:
    """Add ``monto_cero`` and ``observacion`` to ``WRITTEN`` movement lines. Unexpected signs are noted, not fixed."""
    exact_amount = col(EXACT_AMOUNT)
    movement_type = col("transaccion")
    is_negative = amounts.is_negative(exact_amount)
    unexpected_sign_note = concat(
        movement_type,
        when(is_negative, " con monto negativo").otherwise(" con monto positivo"),
        lit(", signo inesperado (se conserva el original)"),
    )
    note = when(
        amounts.is_zero(exact_amount),
        "movimiento de monto cero, sin efecto en el saldo",
    ).when(is_negative == (movement_type == "deposito"), unexpected_sign_note)
    return movements.withColumns(
        {
            "tipo_transaccion": movement_type,
            "monto_cero": amounts.is_zero(exact_amount),
            "observacion": note,
        }
    )


def lenient_account_rows(lines: DataFrame) -> DataFrame:
    """Build the account table from lines kept by lenient parsing. No interest is added."""
    age = col("edad")
    return keep_latest_per_key(lines, "cuenta_id").select(
        "cuenta_id",
        "nombre",
        col("saldo").alias("saldo_inicial"),
        when(age.between(0, _MAX_PLAUSIBLE_AGE), age).alias("edad"),
        coalesce(
            match_allowed_value(col("tipo"), ACCOUNT_TYPES), lit(UNKNOWN_TYPE)
        ).alias("tipo"),
        col("saldo").alias("saldo_final"),
    )


def lenient_transaction_rows(lines: DataFrame) -> DataFrame:
    """Build the ledger from lines kept by lenient parsing. No anomalies are flagged."""
    transaction_type = coalesce(
        match_allowed_value(col("tipo"), TRANSACTION_TYPES), lit(UNKNOWN_TYPE)
    )
    return keep_latest_per_key(lines, "id").select(
        "id",
        "fecha",
        "monto",
        transaction_type.alias("tipo"),
        lit(False).alias("anomalia"),
    )


def lenient_movement_rows(lines: DataFrame) -> DataFrame:
    """Build the movement table from lines kept by lenient parsing, using the input sequence number as the id."""
    return lines.select(
        col("secuencia").alias("id"),
        "cuenta_id",
        "fecha",
        col("transaccion").alias("tipo_transaccion"),
        "monto",
        "descripcion",
    )
