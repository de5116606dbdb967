"""Rebuild transfer state from saga events.

Decodable messages are deduplicated by event id: the first to arrive is the *event* and the rest are duplicates.
There is no ordering guarantee across topics, so events are applied in *event order*: by event time, then by
saga step, then by arrival sequence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
    zip_with,
)

from cuadre.functions.dates import overlapping_period_starts
from cuadre.functions.money import MONEY_TYPE, strip_trailing_zeros
from cuadre.operators.keyed import top_n_per_key, join_lookup
from cuadre.operators.ordered import add_row_number, add_running_totals
from cuadre.sources.messages import (
    APPLIED,
    CLOSED,
    EVENT_TYPES,
    REJECTED,
    REQUESTED,
    is_response,
    is_type,
)
from cuadre.storage import materialize

PENDING = "PENDIENTE"
COMPLETED = "COMPLETADA"
DECLINED = "RECHAZADA"
APPLIED_IN_ACCOUNTS = "APLICADA_EN_CUENTAS"
REJECTED_IN_ACCOUNTS = "RECHAZADA_EN_CUENTAS"
UNKNOWN = "DESCONOCIDO"


def extract_events(messages: DataFrame) -> DataFrame:
    """Deduplicate decodable messages by event id, keeping the first to arrive, and fill missing event times."""
    return with_event_time(top_n_per_key(messages, ["evento_id"], ["secuencia"]))


def with_event_time(messages: DataFrame) -> DataFrame:
    """Fill a missing ``ocurrido_en`` with the arrival time."""
    return messages.withColumn("ocurrido_en", coalesce("ocurrido_en", "recibido_en"))


def event_order() -> list[Column]:
    step = coalesce(
        *(when(is_type(event_type), event_type.step) for event_type in EVENT_TYPES)
    )
    return [col("ocurrido_en"), step, col("secuencia")]


def last_event_value(value: Column | str, condition: Column) -> Column:
    """Aggregate to ``value`` from the last event matching ``condition`` in event order, even if that value is null."""
    return max_by(value, when(condition, struct(*event_order())))


def _target_state() -> Column:
    """Return the state an event transitions its transfer to, or null for a close event with no final state."""
    return (
        when(is_type(REQUESTED), PENDING)
        .when(is_type(APPLIED), APPLIED_IN_ACCOUNTS)
        .when(is_type(REJECTED), REJECTED_IN_ACCOUNTS)
        .otherwise(col("estado_final"))
    )


def current_state() -> Column:
    """Aggregate to a transfer's current state. Uses constant space and handles out-of-order events."""
    state = _target_state()
    return coalesce(last_event_value(state, state.isNotNull()), lit(UNKNOWN))


def was_compensated() -> Column:
    """Aggregate to a flag indicating whether the last close event released quota."""
    return coalesce(last_event_value("cupo_liberado", is_type(CLOSED)) > 0, lit(False))


def timeline(entry: Column) -> Column:
    """Collect ``entry`` for each event into an array sorted in event order."""
    return sort_array(collect_list(struct(*event_order(), entry.alias("entry"))))[
        "entry"
    ]


def rebuild_states(events: DataFrame) -> DataFrame:
    """Return one row per transfer with its state and a step description for each event.

    The steps array collects all of a transfer's events into one row. Use ``project_states`` if it is not needed.
    """
    step = struct(
        _target_state().alias("state"),
        is_type(CLOSED).alias("closes"),
        _event_description().alias("text"),
    )
    states = events.groupBy("transferencia_id").agg(
        current_state().alias("estado"),
        last_event_value(
            zeroifnull("monto").cast(MONEY_TYPE), is_type(REQUESTED)
        ).alias("monto"),
        last_event_value("procesado_por", is_response()).alias("procesado_por"),
        last_event_value("motivo", is_type(REJECTED)).alias("motivo"),
        was_compensated().alias("compensada"),
        timeline(step).alias("pasos"),
    )
    return states.withColumn("pasos", _describe_steps(col("pasos")))


def _event_description() -> Column:
    """Return an event's description. For a close event, return only the suffix that follows the state."""
    instance, reason = (
        coalesce(name, lit("null")) for name in ("procesado_por", "motivo")
    )
    released = col("cupo_liberado")
    return (
        when(is_type(REQUESTED), "1. solicitada: cupo reservado")
        .when(is_type(APPLIED), concat(lit("2. aplicada por "), instance))
        .when(
            is_type(REJECTED),
            concat(lit("2. rechazada por "), instance, lit(": "), reason),
        )
        .when(
            released > 0,
            concat(
                lit(": COMPENSACION, cupo liberado "), strip_trailing_zeros(released)
            ),
        )
    )


def _describe_steps(steps: Column) -> Column:
    """Format steps, given in event order, as text. The state is forward-filled for close events that have none."""
    state_indices = array_compact(
        transform(steps, lambda step, index: when(step["state"].isNotNull(), index))
    )
    state_runs = zip_with(
        array_prepend(state_indices, 0),
        array_append(state_indices, size(steps)),
        lambda start, end: array_repeat(
            coalesce(get(steps, start)["state"], lit(UNKNOWN)), end - start
        ),
    )

    def format_step(step: Column, state: Column) -> Column:
        return concat_ws(
            "", when(step["closes"], concat(lit("3. cerrada "), state)), step["text"]
        )

    return zip_with(steps, flatten(state_runs), format_step)


def project_states(events: DataFrame) -> DataFrame:
    """Return one compact row per transfer with its current state. Supports streaming input."""
    return events.groupBy("transferencia_id").agg(
        current_state().alias("estado"),
        was_compensated().alias("compensada"),
        count("*").alias("eventos"),
        F.min("ocurrido_en").alias("primero_en"),
        F.max("ocurrido_en").alias("ultimo_en"),
    )


def check_response_deadlines(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Match each request to its earliest response within ``timeout_seconds``, or flag it as ``vencida``.

    The timeout applies in both directions to tolerate clock skew. Supports streaming input in either arrival order.
    A request goes to the time bucket of its event time and a response to the two buckets that could hold a matching
    request, so an id with an unbounded number of responses is still partitioned by time.
    """
    timeout_us = timeout_seconds * 1_000_000
    ts = unix_micros("ocurrido_en")
    is_request = is_type(REQUESTED)
    buckets = when(is_request, overlapping_period_starts(ts, ts, 2 * timeout_us)).when(
        is_response() & isnotnull("causa_evento_id"),
        overlapping_period_starts(ts - timeout_us, ts + timeout_us, 2 * timeout_us),
    )
    response = struct(ts.alias("time"), "secuencia", "evento_id", "tipo")
    grouped = (
        events.withColumn("periodo", explode(buckets))
        .groupBy(coalesce("causa_evento_id", "evento_id").alias("solicitud"), "periodo")
        .agg(
            F.max(when(is_request, col("transferencia_id"))).alias("transferencia_id"),
            F.max(when(is_request, col("ocurrido_en"))).alias("solicitada_en"),
            collect_list(when(~is_request, response)).alias("respuestas"),
        )
    )
    request_ts = unix_micros("solicitada_en")
    first_response = array_min(
        F.filter("respuestas", lambda x: F.abs(x["time"] - request_ts) <= timeout_us)
    )
    return grouped.filter(isnotnull("solicitada_en")).select(
        col("solicitud").alias("evento_id"),
        "transferencia_id",
        "solicitada_en",
        first_response["evento_id"].alias("respuesta_id"),
        first_response["tipo"].alias("respuesta_tipo"),
        first_response.isNull().alias("vencida"),
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events that arrived before earlier events of the same transfer, with an inversion count for each.

    Avoids a pairwise self-join. At the highest bit where two arrival positions differ, the later one has a 1.
    So for each bit, a running count in event order over the events that share all higher bits counts the
    inversions. A transfer with n events produces n log n rows, which may be spread across many tasks.
    """
    id_cols = ["evento_id", "transferencia_id", "tipo"]
    stored = materialize(events.select(*id_cols, "ocurrido_en", "secuencia"))
    for name, order_by in (
        ("posicion_hecho", event_order()),
        ("posicion_llegada", ["secuencia"]),
    ):
        stored = materialize(
            add_row_number(
                stored.rows, ["transferencia_id"], order_by, name, stored.size
            )
        )
    ranked = stored.rows

    out_of_order_transfers = (
        ranked.filter("posicion_hecho != posicion_llegada")
        .groupBy("transferencia_id")
        .agg(length(F.bin(F.max("posicion_llegada"))).alias("bits"))
    )
    bits = materialize(
        join_lookup(ranked, out_of_order_transfers, ["transferencia_id"], "inner")
        .withColumn("bit", explode(sequence(lit(0), col("bits") - 1)))
        .selectExpr(
            *id_cols,
            "posicion_hecho",
            "posicion_llegada",
            "bit",
            "shiftright(posicion_llegada, bit + 1) AS higher_bits",
            "getbit(posicion_llegada, bit) AS digit",
        )
    )
    prefix_cols = ["transferencia_id", "bit", "higher_bits"]
    counts = add_running_totals(
        bits.rows, prefix_cols, ["posicion_hecho"], {"ones": col("digit")}, bits.size
    )
    return (
        counts.filter("digit = 0 AND ones > 0")
        .groupBy(*id_cols, "posicion_hecho", "posicion_llegada")
        .agg(F.sum("ones").alias("adelantados"))
    )
