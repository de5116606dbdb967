"""Parsing, validation and enrichment of legacy export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cuadre.operators import enrichment
from cuadre.operators.routing import (
    kept,
    parsed_columns,
    route_lenient,
    route_strict,
    filter_written,
)
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.layouts import ACCOUNTS, MOVEMENTS, TRANSACTIONS, Layout
from cuadre.sources.legacy_files import read_lines
from cuadre.storage import Materialized, materialize


def _read_validated(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    routed = route_strict(read_lines(spark, data_dir, layout), layout)
    return routed.select("secuencia", "desenlace", "etapa", "campo", *layout.fields)


def read_written(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the export lines that pass strict validation, with their typed fields."""
    return filter_written(route_strict(read_lines(spark, data_dir, layout), layout))


def materialize_written(
    spark: SparkSession, data_dir: str, layout: Layout
) -> Materialized:
    """Materialize the valid lines without their raw text. For plans that read them twice, this is cheaper than reparsing."""
    return materialize(
        read_written(spark, data_dir, layout).select(parsed_columns(layout))
    )


def read_kept(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the export lines that pass lenient validation, with their typed fields."""
    return kept(route_lenient(read_lines(spark, data_dir, layout), layout))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify transaction lines as written, filtered (non-positive amount) or discarded, with the first failed check."""
    return _read_validated(spark, data_dir, TRANSACTIONS)


def validate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify account balance lines as written or discarded, with the first failed check."""
    return _read_validated(spark, data_dir, ACCOUNTS)


def validate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify movement lines as written or discarded. Signs and zero amounts are preserved."""
    return _read_validated(spark, data_dir, MOVEMENTS).withColumnRenamed(
        "transaccion", "tipo_transaccion"
    )


def flag_transaction_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag incoming transactions that duplicate another id's values or exceed the threshold, and add the reason."""
    flagged = enrichment.flag_anomalies(
        materialize_written(spark, data_dir, TRANSACTIONS).rows, policy
    )
    return flagged.select(
        "secuencia", *TRANSACTIONS.fields, "duplicado_de", "anomalia", "motivo_anomalia"
    )


def account_review_notes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return incoming account lines that need manual review: possible duplicates, zero balances and high ages."""
    annotated = enrichment.add_review_notes(
        materialize_written(spark, data_dir, ACCOUNTS).rows, policy
    )
    return annotated.filter(isnotnull("observacion")).select(
        "secuencia", "cuenta_id", "duplicado_de", "observacion"
    )


def lenient_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with the lenient start-up rules: allow unknown types and missing ages, keep the last line per id."""
    return enrichment.lenient_account_rows(read_kept(spark, data_dir, ACCOUNTS))


def lenient_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger with the lenient start-up rules.

    Unknown types are allowed, amounts must be positive, and the last line per id is kept.
    """
    return enrichment.lenient_transaction_rows(read_kept(spark, data_dir, TRANSACTIONS))


def lenient_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every movement line with a parseable account, date and amount, regardless of type."""
    return enrichment.lenient_movement_rows(
        read_kept(spark, data_dir, MOVEMENTS)
    ).withColumnRenamed("id", "secuencia")
