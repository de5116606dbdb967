"""Recover transfers left pending by an outage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from cuadre.operators.keyed import top_n_per_key
from cuadre.operators.saga import PENDING
from cuadre.services.closing import ClosingService
from cuadre.services.relay import CREATION_ORDER, OutboxRelay
from cuadre.session import run_concurrently
from cuadre.sources.deliveries import require_same_input
from cuadre.sources.messages import REQUESTED, is_response, is_type, read_decodable
from cuadre.sources.tables import read_table
from cuadre.storage import materialize, work_area


def job_saga_recovery(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    transfer: str | None = None,
) -> DataFrame:
    """Close pending transfers that have a response, resend unanswered requests, and return the actions taken.

    Requests are resent with their original event id, so an account service that already received one does not pay
    twice. Unpublished outbox requests are left to the relay, and transfers without a request are flagged for review.
    If ``transfer`` is given, only the transfer with that id is recovered.
    """
    area = work_area(spark, work_dir, "saga-recovery")
    require_same_input(
        area, data_dir, ["transferencia", "evento_saliente", "mensaje"], transfer
    )
    transfers = read_table(spark, data_dir, "transferencia")
    outbox = read_table(spark, data_dir, "evento_saliente")
    pending = transfers.filter(col("estado") == PENDING)
    if transfer is not None:
        pending = pending.filter(col("id") == transfer)
    pending_ids = pending.select(col("id").alias("transferencia_id"))

    def get_first_per_transfer(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
        return materialize(
            top_n_per_key(
                df.join(pending_ids, pending_ids.columns, "semi"),
                pending_ids.columns,
                order,
            )
        ).rows

    closing_service = ClosingService(area)
    responses, requests, *_ = run_concurrently(
        spark,
        lambda: get_first_per_transfer(
            read_decodable(spark, data_dir).filter(is_response()), ("secuencia",)
        ),
        lambda: get_first_per_transfer(
            outbox.filter(is_type(REQUESTED)), CREATION_ORDER
        ),
        lambda: closing_service.start_from(transfers),
        lambda: closing_service.outbox.start_from(outbox),
    )
    retries = requests.filter(isnotnull("publicado_en")).join(
        responses, pending_ids.columns, "anti"
    )
    run_concurrently(
        spark,
        lambda: closing_service.handle(0, responses, pending),
        lambda: OutboxRelay(area / "reenvio").handle(
            0, retries.withColumn("publicado_en", lit(None).cast("timestamp"))
        ),
    )

    closed = closing_service.transfers.changes.read().selectExpr(
        "id AS transferencia_id", "estado", "motivo", "cupo_liberado"
    )
    action = (
        when(isnotnull("respuesta_id"), "CERRAR")
        .when(isnull("evento_id"), "REVISAR")
        .when(isnull("publicado_en"), "ESPERAR")
        .otherwise("REENVIAR")
    )
    return (
        pending_ids.join(
            responses.selectExpr("transferencia_id", "evento_id AS respuesta_id"),
            pending_ids.columns,
            "left",
        )
        .join(
            requests.select("transferencia_id", "evento_id", "publicado_en"),
            pending_ids.columns,
            "left",
        )
        .join(closed, pending_ids.columns, "left")
        .select(
            "transferencia_id",
            action.alias("accion"),
            coalesce("respuesta_id", "evento_id").alias("evento_id"),
            coalesce("estado", lit(PENDING)).alias("estado"),
            "motivo",
            "cupo_liberado",
        )
    )
