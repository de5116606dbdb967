"""Aggregations over the ledger and account movements. All support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    year,
)

from cuadre.functions.dates import date_desc_sort_key
from cuadre.functions.money import mean_amount, amount_or_zero, total
from cuadre.functions.text import match_allowed_value
from cuadre.operators.keyed import top_n_per_key
from cuadre.sources.layouts import MOVEMENT_TYPES

RECENT_MOVEMENTS = 5
TYPE_TOTALS = ("total_depositos", "total_retiros", "total_compras")


def is_debit() -> Column:
    """Check whether the type is exactly ``debito``. Every other transaction counts as a credit."""
    return col("tipo").eqNullSafe("debito")


def summarise_days(
    ledger: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum debits and credits, and count transactions and anomalies, per date. Supports streaming input."""
    return (
        ledger.filter("fecha IS NOT NULL")
        .groupBy("fecha", *extra_group_cols)
        .agg(
            total("monto", is_debit()).alias("total_debitos"),
            total("monto", ~is_debit()).alias("total_creditos"),
            count("*").alias("cantidad_transacciones"),
            count_if("anomalia").alias("cantidad_anomalias"),
        )
    )


def movement_type() -> Column:
    """Return a stored movement's type in lower case, or null if it is not in ``MOVEMENT_TYPES``."""
    return match_allowed_value(col("tipo_transaccion"), MOVEMENT_TYPES)


def totals_by_type() -> list[Column]:
    """Return a signed sum aggregate for each movement type, aliased as in ``TYPE_TOTALS``."""
    type_col = movement_type()
    return [
        total("monto", type_col == value).alias(name)
        for value, name in zip(MOVEMENT_TYPES, TYPE_TOTALS)
    ]


def web_net_balance() -> Column:
    """Return the web channel's net balance.

    Unlike the annual job, it subtracts withdrawals and purchases regardless of their sign.
    """
    return col("total_depositos") - col("total_retiros") - col("total_compras")


def build_annual_statements(movements: DataFrame) -> DataFrame:
    """Aggregate loaded movements into one statement per account and year."""
    return movements.groupBy("cuenta_id", year("fecha").alias("anio")).agg(
        *totals_by_type(),
        total("monto").alias("saldo_neto"),
        count("*").alias("cantidad_movimientos"),
        count_if("monto_cero").alias("movimientos_en_cero"),
    )


def build_account_profiles(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Enrich each account with the count, sums and mean of its movements, all 0 if it has none."""
    movement_stats = movements.groupBy("cuenta_id").agg(
        count("*").alias("cantidad_movimientos"),
        *totals_by_type(),
        total("monto").alias("monto_movimientos"),
    )
    return accounts.join(movement_stats, "cuenta_id", "left").withColumns(
        {
            "cantidad_movimientos": coalesce("cantidad_movimientos", lit(0)),
            **{
                name: amount_or_zero(name)
                for name in (*TYPE_TOTALS, "monto_movimientos")
            },
            "monto_promedio": mean_amount(
                col("monto_movimientos"), col("cantidad_movimientos")
            ),
        }
    )


def collect_recent_movements(
    movements: DataFrame, entry: Column, name: str
) -> DataFrame:
    """Collect ``entry`` for each account's five latest movements into the array column ``name``.

    Null dates sort last and ties are broken by ascending id. Accounts without movements are omitted.
    """
    entries = movements.select(
        "cuenta_id",
        date_desc_sort_key("fecha").alias("age"),
        "id",
        entry.alias("entry"),
    )
    latest_entries = top_n_per_key(
        entries, ["cuenta_id"], ["age", "id"], RECENT_MOVEMENTS
    )
    return latest_entries.groupBy("cuenta_id").agg(
        sort_array(collect_list(struct("age", "id", "entry")))["entry"].alias(name)
    )
