"""Batch jobs that run the transfer and ATM services over a full backlog.

Balances always start from the stored accounts, which are never modified, and all ids are derived from the requests, so
rerunning an interrupted job cannot move money twice. Intake processes new requests incrementally in the same work area.
The other jobs process a single backlog in full and reject a work area created for different input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from cuadre.functions.money import MONEY_TYPE, total
from cuadre.operators import atm, intake, settlement
from cuadre.operators.clearing import REFUSED_BY, clear
from cuadre.operators.keyed import union_by_name
from cuadre.operators.saga import COMPLETED, DECLINED
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.services.accounts import DEFAULT_INSTANCE
from cuadre.services.intake import IntakeService
from cuadre.services.quota import QUOTA_SCHEMA
from cuadre.session import run_concurrently
from cuadre.sinks.tables import BatchLog, Table
from cuadre.sources.deliveries import Deliveries, require_same_input
from cuadre.sources.messages import REQUESTED, build_envelope
from cuadre.sources.tables import SCHEMAS, read_table
from cuadre.storage import Folder, materialize, work_area

_AUDIT_SCHEMA = """
    evento_id string, topico string, tipo string, transferencia_id string, cuerpo string, ocurrido_en timestamp"""
_SAGA_SCHEMA = """
    solicitud_id bigint, recibida_en timestamp, fecha date, clave_idempotencia string, cuenta_origen bigint,
    cuenta_destino bigint, monto decimal(19,2), resultado string, aplicada boolean, motivo string,
    saldo_origen decimal(38,2), saldo_destino decimal(38,2), cupo_liberado decimal(19,2)"""
_ATM_JOURNAL_SCHEMA = """
    operacion_id bigint, cuenta_id bigint, codigo string, monto_entregado decimal(19,2), saldo decimal(19,2)"""


def job_transfer_intake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process all requests on top of the stored transfers and return each result with the quota reserved so far.

    A rerun in the same work area processes only newly logged requests, ordered after all earlier ones.
    """
    service = IntakeService(work_area(spark, work_dir, "intake"), policy)
    service.start_from(read_table(spark, data_dir, "transferencia"))
    for batch_id, requests in Deliveries(
        service.area, data_dir, "solicitud_transferencia"
    ).unfinished():
        service.handle(batch_id, requests)
    responses = service.answers.scan(service.answers.batches())
    return intake.with_reserved(responses).select(
        "solicitud_id", "fecha", "resultado", "reservado"
    )


def job_bulk_transfers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process bulk submissions and return totals for each. They share the daily quota and have no idempotency keys."""
    service = IntakeService(work_area(spark, work_dir, "bulk"), policy)
    require_same_input(service.area, data_dir, ["solicitud_transferencia"], policy)
    bulk_requests = read_table(spark, data_dir, "solicitud_transferencia").filter(
        isnotnull("lote_id")
    )
    is_accepted = intake.is_accepted()
    return (
        service.handle(0, bulk_requests.withColumn("clave", lit(None).cast("string")))
        .groupBy("lote_id")
        .agg(
            count_if(is_accepted).alias("aceptadas"),
            count_if(~is_accepted).alias("rechazadas"),
            total("monto", is_accepted).alias("monto_aceptado"),
        )
    )


def run_sagas(
    requests: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the final outcome of each request's saga, as if the sagas ran sequentially."""
    cleared = intake.clear_sagas(
        intake.without_history(intake.with_date_and_key(requests)), accounts, policy
    )
    result = coalesce(
        intake.intake_refusal(), when(col("aplicada"), COMPLETED).otherwise(DECLINED)
    )
    released_quota = (
        when(result == DECLINED, col("monto"))
        .when(result == COMPLETED, 0)
        .cast(MONEY_TYPE)
    )
    settled = settlement.with_balances_after(cleared, intake.ARRIVAL_ORDER)
    return settled.withColumns({"resultado": result, "cupo_liberado": released_quota})


def _build_saga_events(sagas: DataFrame) -> DataFrame:
    """Build the request, response and closing events for each saga."""
    transfer_id = col("transferencia_id")
    sagas_with_ids = (
        sagas.withColumns(
            {
                "transferencia_id": intake.transfer_id(),
                "ocurrido_en": col("recibida_en"),
            }
        )
        .withColumn("causa_evento_id", intake.request_event_id(transfer_id))
        .withColumn("respuesta_id", settlement.answer_id(col("causa_evento_id")))
    )
    events = array(
        build_envelope(REQUESTED, evento_id="causa_evento_id"),
        settlement.answer_event(
            evento_id="respuesta_id", procesado_por=lit(DEFAULT_INSTANCE)
        ),
        intake.closing_event(transfer_id, "resultado", "ocurrido_en"),
    )
    return sagas_with_ids.select(inline(events), "ocurrido_en")


def write_closing_balances(
    accounts: DataFrame, payments: DataFrame, area: Folder
) -> DataFrame:
    """Apply the successful ``payments`` and write the account table, provided the balance totals reconcile.

    Returns the accounts with their inflows, outflows and closing balances.
    """
    balances = materialize(
        settlement.with_closing_balances(accounts, payments),
        opening=total("saldo_final"),
        paid_out=total("retirado"),
        closing=total("saldo_cierre"),
    )
    settlement.verify_conservation(**balances.metrics)
    Table(area / "cuenta", SCHEMAS["cuenta"]).replace(
        balances.rows.withColumn("saldo_final", col("saldo_cierre"))
    )
    return balances.rows


def job_transfer_saga(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run every request through intake, settlement and closing; write transfers, balances, quota and audit log."""
    area = work_area(spark, work_dir, "saga")
    require_same_input(area, data_dir, ["solicitud_transferencia", "cuenta"], policy)
    requests = read_table(spark, data_dir, "solicitud_transferencia")
    accounts = read_table(spark, data_dir, "cuenta")
    outcomes = BatchLog(area / "saga", _SAGA_SCHEMA).append(
        0, lambda: run_sagas(requests.drop("lote_id"), accounts, policy)
    )

    sagas = outcomes.filter(col("resultado").isin(COMPLETED, DECLINED))
    transfers = intake.new_transfers(sagas, col("resultado"))
    run_concurrently(
        spark,
        lambda: write_closing_balances(accounts, sagas.filter("aplicada"), area),
        lambda: Table(area / "transferencia", SCHEMAS["transferencia"]).replace(
            transfers
        ),
        lambda: Table(area / "cupo_diario", QUOTA_SCHEMA).replace(
            intake.daily_quotas(transfers, policy)
        ),
        lambda: BatchLog(area / "evento_registrado", _AUDIT_SCHEMA).append(
            0, _build_saga_events(sagas)
        ),
    )
    return outcomes.select(
        "solicitud_id", "resultado", "saldo_origen", "saldo_destino", "cupo_liberado"
    )


def job_atm_operations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process the full ATM log in order, write the closing balances, and return the stored journal."""
    area = work_area(spark, work_dir, "atm")
    require_same_input(area, data_dir, ["operacion_cajero", "cuenta"], policy)
    atm_log = read_table(spark, data_dir, "operacion_cajero")
    accounts = read_table(spark, data_dir, "cuenta")
    journal = BatchLog(area / "diario_cajero", _ATM_JOURNAL_SCHEMA).append(
        0, lambda: atm.build_atm_responses(atm_log, accounts, policy)
    )
    withdrawals = journal.filter(col("codigo") == atm.AUTHORISED).selectExpr(
        "cuenta_id AS cuenta_origen",
        "CAST(NULL AS bigint) AS cuenta_destino",
        "monto_entregado AS monto",
    )
    write_closing_balances(accounts, withdrawals, area)
    return journal


def settle_all_channels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Settle transfers and withdrawals chronologically against shared balances and return each account's flows.

    Transfers come first when timestamps tie. Idempotency keys, quota, session validity and dispensing rules are
    ignored.
    """
    accounts = read_table(spark, data_dir, "cuenta")
    requests = read_table(spark, data_dir, "solicitud_transferencia")
    transfers = settlement.with_account_checks(requests, accounts).select(
        col("recibida_en").alias("momento"),
        lit(0).alias("canal"),
        col("solicitud_id").alias("numero"),
        "cuenta_origen",
        "cuenta_destino",
        "monto",
        "apertura_origen",
        "motivo",
    )
    atm_requests = atm.join_requests_to_sessions(
        read_table(spark, data_dir, "operacion_cajero"), [atm.WITHDRAWAL]
    )
    withdrawals = atm.with_account(atm_requests, accounts).select(
        col("ocurrido_en").alias("momento"),
        lit(1).alias("canal"),
        col("operacion_id").alias("numero"),
        col("cuenta_id").alias("cuenta_origen"),
        "monto",
        col("apertura").alias("apertura_origen"),
        atm.withdrawal_rejection_reason().alias("motivo"),
    )
    cleared = clear(
        union_by_name([transfers, withdrawals]),
        "cuenta_origen",
        ["momento", "canal", "numero"],
        settlement.funds_checks(),
        payee="cuenta_destino",
    )
    balances = write_closing_balances(
        accounts,
        cleared.rows.filter(isnull(REFUSED_BY)),
        work_area(spark, work_dir, "books"),
    )
    return balances.selectExpr(
        "cuenta_id",
        "saldo_final AS saldo_apertura",
        "recibido",
        "enviado",
        "retirado",
        "saldo_cierre",
    )
