"""The bank's stored tables and their fixed schemas."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cuadre.storage import Folder

LINE_SCHEMA = "secuencia bigint, archivo string, linea int, contenido string"

SCHEMAS = {
    "archivo_transacciones": LINE_SCHEMA,
    "archivo_cuentas": LINE_SCHEMA,
    "archivo_movimientos": LINE_SCHEMA,
    "cuenta": """
        cuenta_id bigint, nombre string, saldo_inicial decimal(19,2), edad int, tipo string,
        saldo_final decimal(19,2)""",
    "transaccion": "id bigint, fecha date, monto decimal(19,2), tipo string, anomalia boolean",
    "movimiento_anual": """
        id bigint, cuenta_id bigint, fecha date, tipo_transaccion string, monto decimal(19,2), descripcion string""",
    "transferencia": """
        id string, clave_idempotencia string, cuenta_origen bigint, cuenta_destino bigint, monto decimal(19,2),
        estado string, motivo string, fecha date, creada_en timestamp, actualizada_en timestamp""",
    "evento_saliente": """
        evento_id string, topico string, tipo string, transferencia_id string, payload string, creado_en timestamp,
        publicado_en timestamp, intentos int""",
    "evento_procesado": """
        evento_id string, transferencia_id string, aplicada boolean, motivo string, saldo_origen decimal(38,2),
        saldo_destino decimal(38,2), respuesta_id string, procesado_por string, procesado_en timestamp""",
    "mensaje": """
        secuencia bigint, topico string, tipo string, cuerpo string, recibido_en timestamp,
        entregas array<struct<suscripcion: string, consumidor: string, intentos: int, confirmado: boolean>>""",
    "solicitud_transferencia": """
        solicitud_id bigint, recibida_en timestamp, lote_id bigint, clave string, cuenta_origen bigint,
        cuenta_destino bigint, monto decimal(19,2)""",
    "operacion_cajero": """
        operacion_id bigint, ocurrido_en timestamp, terminal string, tipo string, sesion string, cuenta_id bigint,
        monto decimal(19,2)""",
    "llamada": """
        llamada_id bigint, terminada_en timestamp, canal string, servicio string, recurso string, usuario string,
        cuenta_token bigint, roles_token array<string>, cuenta_id bigint,
        consulta struct<desde: date, hasta: date, pagina: int, tamano: int>, codigo int, duracion_ms int""",
}

_SPLIT_SIZE_BYTES = 128 * 1024 * 1024


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_folder(spark, data_dir, name).path
    )


def read_for_account(
    spark: SparkSession, data_dir: str, name: str, account_id: int | None
) -> DataFrame:
    """Read one account's rows using predicate pushdown, or all rows with a non-null account if ``account_id`` is None."""
    account_col = col("cuenta_id")
    return read_table(spark, data_dir, name).filter(
        account_col.isNotNull() if account_id is None else account_col == account_id
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, data_dir, name), data_dir, name)


def spread_for_parsing(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition raw text rows across all cores if the source table has too few files to use them.

    Parsing costs far more than scanning. A table with enough files or bytes is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    file_count, size_bytes = table_folder(rows.sparkSession, data_dir, name).usage()
    return (
        rows.repartition(parallelism, "secuencia")
        if max(file_count, size_bytes / _SPLIT_SIZE_BYTES) < parallelism / 2
        else rows
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform(rows: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``rows`` with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    quoted_columns = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        [
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        ]
    )


def create_single_row_df(spark: SparkSession, values: Mapping[str, Any]) -> DataFrame:
    """Create a single-row DataFrame of literals, such as the counters of a run."""
    return spark.range(0, 1, 1, 1).select(
        [lit(value).alias(name) for name, value in values.items()]
    )
