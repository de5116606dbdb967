"""Reports on transfer request validation, settlement and the state of the transfer service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from cuadre.operators import intake, settlement
from cuadre.operators.keyed import top_n_per_key, join_lookup, union_by_name
from cuadre.operators.saga import COMPLETED, DECLINED, PENDING
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.tables import read_table


def transfer_account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each request independently, that both accounts exist and the stored balance covers the amount."""
    requests = settlement.with_opening_balances(
        read_table(spark, data_dir, "solicitud_transferencia"),
        read_table(spark, data_dir, "cuenta"),
    )
    origin_balance = col("apertura_origen")
    destination_balance = col("apertura_destino")
    amount = col("monto")
    status = (
        when(isnull("existe_origen"), "ORIGEN_INEXISTENTE")
        .when(isnull("existe_destino"), "DESTINO_INEXISTENTE")
        .when(origin_balance.isNull() | destination_balance.isNull(), "SIN_SALDO")
        .otherwise("OK")
    )
    return requests.select(
        "solicitud_id",
        status.alias("estado"),
        origin_balance.alias("saldo_origen"),
        destination_balance.alias("saldo_destino"),
        coalesce(
            (status == "OK") & (amount > 0) & (origin_balance >= amount), lit(False)
        ).alias("cubierta"),
    )


def settle_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle all requests in arrival order, ignoring idempotency keys and quotas. Credits can fund later requests."""
    requests = read_table(spark, data_dir, "solicitud_transferencia").drop(
        "lote_id", "clave"
    )
    settled = settlement.settle(
        requests, read_table(spark, data_dir, "cuenta"), intake.ARRIVAL_ORDER
    )
    return settled.select(
        "solicitud_id", "aplicada", "motivo", "saldo_origen", "saldo_destino"
    )


def idempotent_request(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match each retried request to the stored or newly accepted transfer that first used its idempotency key.

    ``coincide`` is false if the client reused a key with a different payee or amount, in which case the transfer
    returned is not the one requested.
    """
    stored = read_table(spark, data_dir, "transferencia")
    requests = intake.with_date_and_key(
        read_table(spark, data_dir, "solicitud_transferencia").drop("lote_id")
    )
    decisions = intake.admit(
        intake.with_history(requests, stored, intake.daily_quotas(stored, policy)),
        policy=policy,
    )

    payload = struct("cuenta_destino", "monto")
    transfers = union_by_name(
        [stored, intake.new_transfers(decisions.filter(intake.is_accepted()))]
    )
    originals = top_n_per_key(
        transfers, ["clave_idempotencia"], ["creada_en", "id"]
    ).select(
        "clave_idempotencia",
        col("id").alias("transferencia_id"),
        "estado",
        payload.alias("original"),
    )
    return join_lookup(
        decisions.filter(col("resultado") == intake.REPEATED),
        originals,
        ["clave_idempotencia"],
    ).select(
        "solicitud_id",
        "clave_idempotencia",
        "transferencia_id",
        "estado",
        (payload == col("original")).alias("coincide"),
    )


def quota_usage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the quota requested, released by rejections, reserved and available, per account and business date."""
    return intake.daily_quotas(read_table(spark, data_dir, "transferencia"), policy)


def transfer_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single dashboard row with the outbox backlog and transfer counts by status."""
    outbox = read_table(spark, data_dir, "evento_saliente").select(
        isnull("publicado_en").alias("espera"), "creado_en"
    )
    is_unpublished = col("espera")
    status = col("estado")
    return union_by_name(
        [outbox, read_table(spark, data_dir, "transferencia").select(status)]
    ).agg(
        count_if(is_unpublished).alias("pendientes_de_publicar"),
        count_if(~is_unpublished).alias("publicados"),
        F.min(when(is_unpublished, col("creado_en"))).alias("pendiente_desde"),
        count_if(status == PENDING).alias("transferencias_pendientes"),
        count_if(status == COMPLETED).alias("transferencias_completadas"),
        count_if(status == DECLINED).alias("transferencias_rechazadas"),
    )
