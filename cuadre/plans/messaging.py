"""Health reports for the outbox and for message delivery to each subscription."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from cuadre.functions.dates import micros_between
from cuadre.operators.keyed import top_n_rows, join_lookup
from cuadre.sources.messages import (
    DECODE_ERROR,
    REQUESTED,
    decode,
    is_type,
    read_decodable,
)
from cuadre.sources.tables import read_table

OUTBOX_BATCH_SIZE = 100
MAX_DELIVERY_ATTEMPTS = 3


def _is_acknowledged(delivery: Column) -> Column:
    return coalesce(delivery["confirmado"], lit(False))


def _is_dead_letter(delivery: Column) -> Column:
    return ~_is_acknowledged(delivery) & (
        coalesce(delivery["intentos"], lit(0)) >= MAX_DELIVERY_ATTEMPTS
    )


def outbox_next_batch(
    spark: SparkSession, data_dir: str, size: int = OUTBOX_BATCH_SIZE
) -> DataFrame:
    """Return the oldest unpublished outbox events, in publishing order."""
    unpublished = read_table(spark, data_dir, "evento_saliente").filter(
        isnull("publicado_en")
    )
    projected = unpublished.select(
        "evento_id", "topico", "transferencia_id", "creado_en", "intentos"
    )
    return top_n_rows(projected, ["creado_en", "evento_id"], size)


def outbox_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outbox events with topic messages: delivered, duplicated, lost, sent but not marked, or pending."""
    receipt_stats = (
        read_decodable(spark, data_dir)
        .groupBy("evento_id")
        .agg(count("*").alias("recibidos"), F.min("recibido_en").alias("recibido_en"))
    )
    n_received = coalesce("recibidos", lit(0))
    status = (
        when(
            isnull("publicado_en"),
            when(n_received == 0, "PENDIENTE").otherwise("SIN_MARCAR"),
        )
        .when(n_received == 0, "PERDIDO")
        .when(n_received == 1, "ENTREGADO")
        .otherwise("DUPLICADO")
    )
    return (
        read_table(spark, data_dir, "evento_saliente")
        .join(receipt_stats, "evento_id", "left")
        .select(
            "evento_id",
            status.alias("estado"),
            n_received.alias("recibidos"),
            micros_between("creado_en", "recibido_en").alias("demora_us"),
        )
    )


def outbox_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each outbox payload can be decoded and is consistent with its outbox row and its transfer.

    ``datos`` holds the payload. Malformed JSON is wrapped in an ``ilegible`` field so that a viewer can display it.
    """
    outbox = read_table(spark, data_dir, "evento_saliente").selectExpr(
        "evento_id AS fila",
        "transferencia_id AS id",
        "topico",
        "tipo",
        "payload AS cuerpo",
    )
    transfer_details = struct(*REQUESTED.details)
    transfers = read_table(spark, data_dir, "transferencia").select(
        "id", transfer_details.alias("guardada")
    )
    finding = (
        when(isnotnull(DECODE_ERROR), concat(lit("ILEGIBLE_"), DECODE_ERROR))
        .when(
            (col("evento_id") != col("fila")) | (col("transferencia_id") != col("id")),
            "OTRO_ID",
        )
        .when(isnull("guardada"), "SIN_TRANSFERENCIA")
        .when(is_type(REQUESTED) & (transfer_details != col("guardada")), "OTROS_DATOS")
        .otherwise("CORRECTO")
    )
    wrapped_payload = when(
        col(DECODE_ERROR) == "JSON", to_json(struct(col("cuerpo").alias("ilegible")))
    )
    return join_lookup(decode(outbox), transfers, ["id"]).select(
        col("fila").alias("evento_id"),
        col("id").alias("transferencia_id"),
        finding.alias("hallazgo"),
        coalesce(wrapped_payload, "cuerpo").alias("datos"),
    )


def subscription_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers and received, acknowledged, dead-lettered and pending deliveries per topic and subscription."""
    delivery = col("entrega")
    is_pending = ~_is_acknowledged(delivery) & ~_is_dead_letter(delivery)
    return (
        read_table(spark, data_dir, "mensaje")
        .select("topico", "recibido_en", explode("entregas").alias("entrega"))
        .filter(delivery.isNotNull())
        .groupBy("topico", delivery["suscripcion"].alias("suscripcion"))
        .agg(
            count("*").alias("recibidos"),
            count_if(_is_acknowledged(delivery)).alias("confirmados"),
            count_if(_is_dead_letter(delivery)).alias("muertos"),
            count_if(is_pending).alias("pendientes"),
            count_distinct(delivery["consumidor"]).alias("consumidores"),
            F.min(when(is_pending, col("recibido_en"))).alias("pendiente_desde"),
        )
    )


def dead_queue_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries that exhausted their retries, and whether each message is decodable and so worth replaying."""
    dead_letters = read_table(spark, data_dir, "mensaje").filter(
        exists("entregas", _is_dead_letter)
    )
    delivery = col("entrega")
    return (
        decode(dead_letters)
        .select("*", posexplode("entregas").alias("indice", "entrega"))
        .filter(_is_dead_letter(delivery))
        .select(
            "secuencia",
            (col("indice") + 1).alias("posicion"),
            col("topico").alias("topico_original"),
            delivery["suscripcion"].alias("suscripcion"),
            "tipo",
            delivery["intentos"].alias("intentos"),
            coalesce("cuerpo", lit("(no es texto)")).alias("cuerpo"),
            isnull(DECODE_ERROR).alias("decodificable"),
        )
    )
