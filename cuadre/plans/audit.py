"""Reports that rebuild transfers from events on the transfer topics and reconcile them with the transfer service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cuadre.functions.dates import micros_between
from cuadre.functions.money import MONEY_TYPE, TOTAL, amount_or_zero, total
from cuadre.operators import saga
from cuadre.operators.keyed import top_n_per_key, join_lookup, union_by_name
from cuadre.sources.messages import (
    APPLIED,
    CLOSED,
    EVENT_TYPES,
    REJECTED,
    REQUESTED,
    is_response,
    is_type,
    read_decodable,
)
from cuadre.sources.tables import read_table
from cuadre.storage import materialize, materialize_table


def _read_events(
    spark: SparkSession, data_dir: str, transfer: str | None = None
) -> DataFrame:
    """Read deduplicated events for all transfers or only ``transfer``.

    A message may share its event id with another transfer's event, so deduplication precedes the final filter.
    """
    messages = read_decodable(spark, data_dir)
    if transfer is None:
        return saga.extract_events(messages)
    matches_transfer = col("transferencia_id") == transfer
    event_ids = materialize_table(
        messages.filter(matches_transfer).select("evento_id").distinct()
    ).rows
    return saga.extract_events(
        messages.join(event_ids, "evento_id", "left_semi")
    ).filter(matches_transfer)


def _read_stored_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transferencia").select(
        col("id").alias("transferencia_id"), "estado", "monto"
    )


def saga_state_rebuild(
    spark: SparkSession, data_dir: str, transfer: str | None = None
) -> DataFrame:
    """Rebuild the state and step descriptions in event order, for all transfers or only ``transfer``."""
    return saga.rebuild_states(_read_events(spark, data_dir, transfer))


def saga_history(
    spark: SparkSession, data_dir: str, transfer: str | None = None
) -> DataFrame:
    """Return a nested timeline with every event's raw payload, for each transfer or only ``transfer``."""
    entry = struct("secuencia", "tipo", "ocurrido_en", col("cuerpo").alias("datos"))
    return (
        _read_events(spark, data_dir, transfer)
        .groupBy("transferencia_id")
        .agg(count("*").alias("cantidad"), saga.timeline(entry).alias("eventos"))
    )


def saga_arrival_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that reached the audit log before an earlier event of the same transfer."""
    return saga.find_out_of_order_events(_read_events(spark, data_dir))


def saga_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response and close latency of each transfer. Clock skew can make either negative."""

    def min_event_time(condition: Column) -> Column:
        return F.min(when(condition, col("ocurrido_en")))

    return (
        _read_events(spark, data_dir)
        .groupBy("transferencia_id")
        .agg(
            min_event_time(is_type(REQUESTED)).alias("solicitada_en"),
            min_event_time(is_response()).alias("respondida_en"),
            min_event_time(is_type(CLOSED)).alias("cerrada_en"),
        )
        .withColumns(
            {
                "respuesta_us": micros_between("solicitada_en", "respondida_en"),
                "cierre_us": micros_between("respondida_en", "cerrada_en"),
                "total_us": micros_between("solicitada_en", "cerrada_en"),
            }
        )
    )


def saga_state_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the state reported by the transfer service with the state rebuilt from events."""
    rebuilt = (
        _read_events(spark, data_dir)
        .groupBy("transferencia_id")
        .agg(
            saga.current_state().alias("estado_reconstruido"),
            saga.last_event_value("monto", is_type(REQUESTED)).alias(
                "monto_solicitado"
            ),
        )
    )
    reported_state = col("estado")
    rebuilt_state = col("estado_reconstruido")
    has_response = rebuilt_state.isin(
        saga.APPLIED_IN_ACCOUNTS, saga.REJECTED_IN_ACCOUNTS
    )
    match_status = (
        when(reported_state.isNull(), "SIN_REGISTRO")
        .when(rebuilt_state.isNull(), "SIN_EVENTOS")
        .when(reported_state == rebuilt_state, "COINCIDE")
        .when((reported_state == saga.PENDING) & has_response, "EN_CURSO")
        .otherwise("DIFIERE")
    )
    return (
        _read_stored_transfers(spark, data_dir)
        .join(rebuilt, "transferencia_id", "full")
        .select(
            "transferencia_id",
            reported_state.alias("estado_informado"),
            rebuilt_state,
            match_status.alias("veredicto"),
            (col("monto") - col("monto_solicitado"))
            .cast(TOTAL)
            .alias("diferencia_monto"),
        )
    )


def cause_effect_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to its request by causation id, and append the requests that have no response."""
    id_cols = ["evento_id", "tipo", "transferencia_id"]
    events = _read_events(spark, data_dir).filter(~is_type(CLOSED))
    events = materialize(
        events.select(*id_cols, col("causa_evento_id").alias("causa_id"), "ocurrido_en")
    ).rows
    requests = events.filter(is_type(REQUESTED))
    responses = events.filter(is_response())

    causes = requests.selectExpr(
        "evento_id AS causa_id",
        "transferencia_id AS causa_de",
        "ocurrido_en AS pedida_en",
    )
    status = (
        when(isnull("causa_de"), "SIN_CAUSA")
        .when(col("causa_de") == col("transferencia_id"), "ENLAZADA")
        .otherwise("OTRA_TRANSFERENCIA")
    )
    joined_responses = join_lookup(responses, causes, ["causa_id"]).select(
        *id_cols,
        "causa_id",
        status.alias("enlace"),
        micros_between("pedida_en", "ocurrido_en").alias("demora_us")
    )
    referenced_ids = responses.select(col("causa_id").alias("evento_id")).distinct()
    unmatched_requests = requests.join(referenced_ids, "evento_id", "left_anti").select(
        *id_cols, lit("SIN_RESPUESTA").alias("enlace")
    )
    return union_by_name([joined_responses, unmatched_requests])


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, duplicates and distinct transfers per event type and in total. Absent types report zeros."""
    type_names = [event_type.name for event_type in EVENT_TYPES]
    type_groups = {name: [name] for name in type_names} | {"TOTAL": type_names}
    first_message = min_by(struct("tipo", "transferencia_id"), "secuencia")
    per_event = (
        read_decodable(spark, data_dir)
        .groupBy("evento_id")
        .agg(
            first_message.alias("evento"),
            *(
                count_if(col("tipo").isin(types)).alias(label)
                for label, types in type_groups.items()
            )
        )
    )

    def build_counts(label: str) -> Column:
        event_count = count_if(col("evento.tipo").isin(type_groups[label]))
        return struct(
            event_count.alias("events"), F.sum(label).alias("messages")
        ).alias(label)

    def build_summary(label: str) -> Column:
        event_count = col(label)["events"]
        message_count = col(label)["messages"]
        return struct(
            lit(label).alias("tipo"),
            zeroifnull(F.sum(event_count)).alias("eventos"),
            zeroifnull(F.sum(message_count - event_count)).alias("repetidos"),
            count_if(event_count > 0).alias("transferencias"),
        )

    per_transfer = per_event.groupBy("evento.transferencia_id").agg(
        *map(build_counts, type_groups)
    )
    return per_transfer.agg(
        array(*map(build_summary, type_groups)).alias("lines")
    ).select(inline("lines"))


def instance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applied, rejected and duplicate responses per account service instance, with its share of the total."""
    decoded = read_decodable(spark, data_dir).selectExpr(
        "evento_id", "secuencia", "tipo", "procesado_por AS instancia"
    )
    messages = materialize(decoded).rows
    events = top_n_per_key(messages, ["evento_id"], ["secuencia"]).withColumn(
        "es_evento", lit(True)
    )
    applied, rejected = (
        count_if(col("es_evento") & is_type(event_type))
        for event_type in (APPLIED, REJECTED)
    )
    processed = count_if(isnull("es_evento"))
    instances = materialize(
        union_by_name([messages, events])
        .filter(is_response())
        .groupBy("instancia")
        .agg(
            applied.alias("aplicadas"),
            rejected.alias("rechazadas"),
            (processed - applied - rejected).alias("duplicados"),
            processed.alias("procesados"),
        ),
        answers=F.sum("procesados"),
    )
    return instances.rows.withColumn(
        "proporcion", col("procesados") / lit(instances.metrics["answers"])
    )


def result_message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response by whether it closes a pending transfer or why it is ignored, based on arrival order."""
    responses = (
        read_decodable(spark, data_dir)
        .filter(is_response())
        .select("secuencia", "tipo", "transferencia_id")
    )
    responses = materialize(responses).rows
    first_responses = responses.groupBy("transferencia_id").agg(
        F.min("secuencia").alias("primera"),
        min_by(is_type(APPLIED), "secuencia").alias("primera_aplica"),
    )
    transfers = first_responses.join(
        _read_stored_transfers(spark, data_dir), "transferencia_id"
    )
    category = (
        when(isnull("estado"), "DESCONOCIDA")
        .when(col("estado") != saga.PENDING, "YA_CERRADA")
        .when(col("secuencia") == col("primera"), "CIERRA")
        .when(is_type(APPLIED) == col("primera_aplica"), "REPETIDA")
        .otherwise("CONTRADICTORIA")
    )
    return join_lookup(responses, transfers, ["transferencia_id"]).select(
        *responses.columns,
        col("estado").alias("estado_guardado"),
        category.alias("clase")
    )


def compensation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed transfers with no close event, multiple close events or an incorrect released quota."""
    close_totals = (
        _read_events(spark, data_dir)
        .filter(is_type(CLOSED))
        .groupBy("transferencia_id")
        .agg(total("cupo_liberado").alias("liberado"), count("*").alias("cierres"))
    )
    closed = _read_stored_transfers(spark, data_dir).filter(
        col("estado").isin(saga.COMPLETED, saga.DECLINED)
    )
    finding = (
        when(col("cierres") == 0, "SIN_CIERRE")
        .when(col("cierres") > 1, "CIERRE_MULTIPLE")
        .when(col("liberado") < col("esperado"), "LIBERA_MENOS")
        .when(col("liberado") > col("esperado"), "LIBERA_MAS")
    )
    return (
        closed.join(close_totals, "transferencia_id", "left")
        .select(
            "transferencia_id",
            "estado",
            when(col("estado") == saga.DECLINED, col("monto"))
            .otherwise(0)
            .cast(MONEY_TYPE)
            .alias("esperado"),
            amount_or_zero("liberado").alias("liberado"),
            coalesce("cierres", lit(0)).alias("cierres"),
        )
        .withColumn("hallazgo", finding)
        .filter(isnotnull("hallazgo"))
    )
