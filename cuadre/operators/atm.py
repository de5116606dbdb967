"""ATM log processing: session validation and withdrawal authorisation against running balances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from cuadre.functions.dates import micros_between, overlapping_period_starts
from cuadre.functions.money import MONEY_TYPE, TOTAL, to_cents, is_null_or_non_positive
from cuadre.functions.rules import dispensing_error_code
from cuadre.operators.clearing import REFUSED_BY, Check, Limit, Veto, clear
from cuadre.operators.keyed import top_n_per_key, join_lookup, union_by_name
from cuadre.operators.ordered import add_running_totals
from cuadre.operators.settlement import INSUFFICIENT_FUNDS, NOT_POSITIVE
from cuadre.policy import DEFAULT_POLICY, Policy

OPENING = "apertura"
INQUIRY = "saldo"
WITHDRAWAL = "retiro"
VALID = "VIGENTE"
NO_SESSION = "SIN_SESION"
AUTHORISED = "AUTORIZADO"
REFUSED = "RECHAZADO"
ANSWERED = "CONSULTA"
LOG_ORDER = ("ocurrido_en", "operacion_id")


def sessions(log: DataFrame) -> DataFrame:
    """Return one row per session, with the account, terminal and ``abierta_en`` of its first opening event."""
    openings = log.filter((col("tipo") == OPENING) & isnotnull("sesion"))
    return top_n_per_key(openings, ["sesion"], LOG_ORDER).select(
        "sesion",
        "cuenta_id",
        col("terminal").alias("terminal_sesion"),
        col("ocurrido_en").alias("abierta_en"),
    )


def join_requests_to_sessions(
    log: DataFrame, request_types: Sequence[str] = (INQUIRY, WITHDRAWAL)
) -> DataFrame:
    """Deduplicate requests of the given types and left join their sessions. Session columns are null if unmatched."""
    requests = log.filter(col("tipo").isin(*request_types)).drop("cuenta_id").distinct()
    return join_lookup(requests, sessions(log), ["sesion"])


def session_state(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return a request's session status: valid on the same terminal, from the opening to the timeout inclusive."""
    elapsed = micros_between("abierta_en", "ocurrido_en")
    return (
        when(elapsed.isNull(), NO_SESSION)
        .when(elapsed < 0, "ANTICIPADA")
        .when(elapsed > policy.session_seconds * 1_000_000, "VENCIDA")
        .when(col("terminal") != col("terminal_sesion"), "OTRO_TERMINAL")
        .otherwise(VALID)
    )


def join_openings_to_requests(
    log: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each session's candidate first opening events, with totals of the requests that would be valid for each.

    The log must be deduplicated and may be an out-of-order stream. Events are grouped by session, terminal and time
    bucket: an opening goes to the bucket of its timestamp, and a request to the two buckets in which its session could
    have opened. This limits each group to a few minutes of one terminal's activity, however long the session is used.
    """
    timeout_micros = policy.session_seconds * 1_000_000
    event_time = unix_micros("ocurrido_en")
    event_type = col("tipo")
    time_buckets = when(
        event_type == OPENING,
        overlapping_period_starts(event_time, event_time, timeout_micros),
    ).when(
        event_type.isin(INQUIRY, WITHDRAWAL),
        overlapping_period_starts(
            event_time - timeout_micros, event_time, timeout_micros
        ),
    )
    groups = (
        log.withColumn("periodo", explode(time_buckets))
        .groupBy("sesion", "terminal", "periodo")
        .agg(
            F.min(when(event_type == OPENING, struct(*LOG_ORDER, "cuenta_id"))).alias(
                "opening"
            ),
            collect_list(
                when(
                    event_type != OPENING,
                    struct(event_time.alias("time"), "tipo", "monto"),
                )
            ).alias("requests"),
        )
    )
    opened_at = unix_micros("opening.ocurrido_en")

    def filter_valid_requests(request_type: str) -> Column:
        return F.filter(
            "requests",
            lambda request: (request["tipo"] == request_type)
            & request["time"].between(opened_at, opened_at + timeout_micros),
        )

    requested_amount = aggregate(
        filter_valid_requests(WITHDRAWAL),
        lit(0).cast(TOTAL),
        lambda acc, request: _add_amount(acc, request["monto"]),
    )
    return groups.filter(isnotnull("opening")).select(
        "sesion",
        "terminal",
        "opening.*",
        size(filter_valid_requests(INQUIRY)).cast("bigint").alias("consultas"),
        size(filter_valid_requests(WITHDRAWAL)).cast("bigint").alias("retiros"),
        requested_amount.alias("monto_pedido"),
    )


def _add_amount(acc: Column, amount: Column) -> Column:
    """Add ``amount`` to ``acc``, cast to precision 37 because Spark reduces the scale when adding at precision 38."""
    return (acc.cast("decimal(37,2)") + zeroifnull(amount)).cast(TOTAL)


def summarise_sessions(log: DataFrame, openings: DataFrame) -> DataFrame:
    """Count valid and invalid requests per opened session, from a log and its ``join_openings_to_requests`` output.

    Both inputs may be streams. An opening is then re-emitted whenever it gains requests, and the row with the most
    valid requests is used.
    """
    valid_count = col("consultas") + col("retiros")
    summary_cols = ("cuenta_id", "terminal", "consultas", "retiros", "monto_pedido")
    candidates = openings.select(
        "sesion",
        struct(*LOG_ORDER, (-valid_count).alias("fullest"), *summary_cols).alias(
            "opening"
        ),
    )
    requests = log.filter(col("tipo").isin(INQUIRY, WITHDRAWAL)).select("sesion")
    return (
        union_by_name([requests, candidates])
        .groupBy("sesion")
        .agg(
            F.min("opening").alias("first"),
            count_if(isnull("opening")).alias("requests"),
        )
        .filter(isnotnull("first"))
        .select("sesion", "first.*", "requests")
        .select(
            "sesion",
            *summary_cols[:2],
            col("ocurrido_en").alias("abierta_en"),
            *summary_cols[2:],
            (col("requests") - valid_count).alias("invalidas"),
        )
    )


def with_account(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``existe`` flag and opening balance ``apertura`` to each request; null for unknown accounts."""
    account_lookup = accounts.select(
        "cuenta_id", lit(True).alias("existe"), col("saldo_final").alias("apertura")
    )
    return join_lookup(requests, account_lookup, ["cuenta_id"])


def withdrawal_rejection_reason() -> Column:
    """Return the account service's balance-independent rejection reason, or null. Requires ``with_account`` columns."""
    return (
        when(is_null_or_non_positive(col("monto")), NOT_POSITIVE)
        .when(isnull("existe"), "Cuenta inexistente")
        .when(isnull("apertura"), "La cuenta no tiene saldo registrado")
    )


def authorise_withdrawals(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Authorise withdrawals against each account's running balance, ignoring session and dispensing rules."""
    requests = with_account(
        join_requests_to_sessions(log, [WITHDRAWAL]), accounts
    ).select(
        *LOG_ORDER,
        "cuenta_id",
        "monto",
        "apertura",
        withdrawal_rejection_reason().alias("falta"),
    )
    settled = _settle_requests(requests, [Veto("account checks", isnotnull("falta"))])
    return settled.select(
        "operacion_id",
        "cuenta_id",
        isnull(REFUSED_BY).alias("autorizado"),
        coalesce("falta", REFUSED_BY, lit("Retiro autorizado")).alias("motivo"),
        when(isnull("falta"), col("saldo")).alias("saldo_resultante"),
    )


def build_atm_responses(
    log: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ATM response to each inquiry and withdrawal. An authorised withdrawal closes its session."""
    precomputed_response = coalesce(
        when(session_state(policy) != VALID, NO_SESSION).when(
            col("tipo") == INQUIRY, ANSWERED
        ),
        dispensing_error_code(col("monto"), policy),
        when(isnull("apertura"), REFUSED),
    )
    requests = with_account(join_requests_to_sessions(log), accounts).select(
        *LOG_ORDER,
        "cuenta_id",
        "sesion",
        "monto",
        "apertura",
        precomputed_response.alias("respuesta"),
    )
    session_withdrawal_limit = Limit(NO_SESSION, need=1, opening=1, per=col("sesion"))
    settled = _settle_requests(
        requests,
        [session_withdrawal_limit, Veto("fixed answer", isnotnull("respuesta"))],
    )

    refused_by = col(REFUSED_BY)
    response_code = (
        when(refused_by.isNull(), AUTHORISED)
        .when(refused_by == NO_SESSION, NO_SESSION)
        .otherwise(coalesce("respuesta", lit(REFUSED)))
    )
    return settled.select(
        "operacion_id",
        "cuenta_id",
        response_code.alias("codigo"),
        when(refused_by.isNull(), col("monto")).alias("monto_entregado"),
        when(response_code.isin(ANSWERED, REFUSED, AUTHORISED), col("saldo")).alias(
            "saldo"
        ),
    )


def _settle_requests(requests: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Clear requests against ``checks`` and then the balance, and add ``saldo``, the balance after each request."""
    balance_limit = Limit(
        INSUFFICIENT_FUNDS,
        need=to_cents(col("monto")),
        opening=to_cents(col("apertura")),
    )
    cleared = clear(requests, "cuenta_id", LOG_ORDER, [*checks, balance_limit])
    dispensed_amount = when(isnull(REFUSED_BY), col("monto")).otherwise(0)
    running_totals = add_running_totals(
        cleared.rows,
        ["cuenta_id"],
        LOG_ORDER,
        {"pagado": dispensed_amount},
        cleared.size,
    )
    return running_totals.withColumn(
        "saldo", (col("apertura") - col("pagado")).cast(MONEY_TYPE)
    )
