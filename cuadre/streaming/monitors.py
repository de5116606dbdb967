"""Streaming summaries and alerts over the ledger, the legacy files and the two operational logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    nullif,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from cuadre.functions import amounts, rules
from cuadre.operators import atm
from cuadre.operators.enrichment import TRANSACTION_DEDUP_KEY
from cuadre.operators.keyed import join_lookup, union_by_name
from cuadre.operators.routing import (
    EXACT_AMOUNT,
    filter_discarded,
    route_strict,
    filter_written,
)
from cuadre.operators.summaries import summarise_days
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.session import run_concurrently
from cuadre.sinks.error_files import DISCARDED_LINE_SCHEMA
from cuadre.sinks.tables import BatchLog
from cuadre.sources.layouts import TRANSACTIONS
from cuadre.sources.tables import SCHEMAS, conform, spread_for_parsing
from cuadre.storage import Folder, work_area
from cuadre.streaming.runner import (
    DEFAULT_INSTALMENTS,
    LiveTable,
    TableReplay,
    consumer,
    deduplicating_consumer,
)

_ALERT_SCHEMA = """
    secuencia bigint, id bigint, fecha date, monto decimal(19,2), tipo string, duplicado_de bigint,
    sobre_umbral boolean"""
_CALL_SCHEMA = "llamada_id bigint, terminada_en timestamp, canal string, servicio string, codigo int, duracion_ms int"


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    instalments: int = DEFAULT_INSTALMENTS,
) -> DataFrame:
    """Update the daily summary incrementally. State is one row per date, so late transactions are never dropped."""
    area = work_area(spark, work_dir, "daily-summary")
    replay = TableReplay(area, data_dir, "transaccion", "id", instalments)
    summary = LiveTable(
        area / "resumen_diario", summarise_days(replay.stream), ["fecha"]
    )
    replay.feed(summary.consumer())
    return summary.read()


class TransactionAlerts:
    """Validates transaction lines, and alerts on high amounts and on duplicates of any earlier line."""

    def __init__(self, area: Folder, policy: Policy = DEFAULT_POLICY) -> None:
        self.area = area
        self.policy = policy
        self.errors = BatchLog(area / "errores", DISCARDED_LINE_SCHEMA)
        self.alerts = BatchLog(area / "alerta", _ALERT_SCHEMA)

    def consumer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of lines, which must arrive in ``secuencia`` order.

        The state store holds the first id for each deduplication key (date, amount and type) and emits it in every
        micro-batch that contains the key, so earlier lines are never reread.
        """
        routed = route_strict(lines, TRANSACTIONS).select(
            *lines.columns,
            "desenlace",
            "etapa",
            "campo",
            "motivo",
            *TRANSACTIONS.fields,
            EXACT_AMOUNT
        )
        first_ids = (
            filter_written(routed)
            .groupBy(*TRANSACTION_DEDUP_KEY)
            .agg(min_by("id", "secuencia").alias("primer_id"))
        )
        return consumer(
            union_by_name([routed, first_ids]), self.area, self._raise_alerts, "update"
        )

    def _raise_alerts(self, batch_id: int, batch_df: DataFrame) -> None:
        first_ids = batch_df.filter(isnotnull("primer_id")).select(
            *TRANSACTION_DEDUP_KEY, "primer_id"
        )
        flagged = join_lookup(
            filter_written(batch_df).drop("primer_id"), first_ids, TRANSACTION_DEDUP_KEY
        ).withColumns(
            {
                "duplicado_de": nullif("primer_id", "id"),
                "sobre_umbral": amounts.exceeds_threshold(
                    col(EXACT_AMOUNT), col("monto"), self.policy.anomaly_threshold
                ),
            }
        )
        run_concurrently(
            self.area.spark,
            lambda: self.alerts.append(
                batch_id, flagged.filter("sobre_umbral OR duplicado_de IS NOT NULL")
            ),
            lambda: self.errors.append(batch_id, filter_discarded(batch_df)),
        )


def stream_transaction_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    instalments: int = DEFAULT_INSTALMENTS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate transaction lines as they arrive, and alert on high amounts and on duplicates of any earlier line."""
    area = work_area(spark, work_dir, "transaction-alerts")
    repartition = partial(
        spread_for_parsing, data_dir=data_dir, name=TRANSACTIONS.source
    )
    replay = TableReplay(
        area, data_dir, TRANSACTIONS.source, "secuencia", instalments, repartition
    )
    monitor = TransactionAlerts(area, policy)
    replay.feed(monitor.consumer(replay.stream))
    return monitor.alerts.read()


class SessionMonitor:
    """Maintains a table of ATM sessions. An earlier opening event that arrives late changes which requests are valid."""

    def __init__(self, area: Folder, policy: Policy = DEFAULT_POLICY) -> None:
        self.area = area
        self.operations = BatchLog(
            area / "operacion_cajero", SCHEMAS["operacion_cajero"]
        )
        self._matched = atm.join_openings_to_requests(self.operations.stream(), policy)
        self.openings = BatchLog(
            area / "apertura", self._matched.schema.toNullable().toDDL()
        )
        summaries = atm.summarise_sessions(
            self.operations.stream(), self.openings.stream()
        )
        self.sessions = LiveTable(area / "sesion", summaries, ["sesion"])

    def consumers(self, operations: DataFrame) -> list[DataStreamWriter]:
        """Build three writers that deduplicate operations, join requests to openings, and select each session's first opening."""
        return [
            deduplicating_consumer(
                operations.filter(isnotnull("sesion")),
                self.area / "sin_copias",
                self.operations.append,
            ),
            consumer(
                self._matched, self.area / "emparejadas", self.openings.append, "update"
            ),
            self.sessions.consumer(),
        ]


def stream_atm_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    instalments: int = DEFAULT_INSTALMENTS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarise each ATM session as its log records arrive."""
    area = work_area(spark, work_dir, "atm-sessions")
    replay = TableReplay(
        area, data_dir, "operacion_cajero", "operacion_id", instalments
    )
    monitor = SessionMonitor(area, policy)
    replay.feed(*monitor.consumers(replay.stream))
    return monitor.sessions.read()


def aggregate_health_windows(
    calls: DataFrame, lateness: str | None = None
) -> DataFrame:
    """Count total, busy, failed and slow calls per channel and service, in ten-minute windows sliding every five minutes.

    By default all late calls are included. A ``lateness`` such as ``"1 day"`` sets a watermark that closes old windows.
    """
    if lateness:
        calls = calls.withWatermark("terminada_en", lateness)
    status = col("codigo")
    duration = col("duracion_ms")
    return (
        calls.groupBy(
            "canal",
            "servicio",
            window("terminada_en", "10 minutes", "5 minutes").alias("inicio"),
        )
        .agg(
            count("*").alias("llamadas"),
            count_if(status == rules.BUSY_STATUS).alias("ocupadas"),
            count_if(rules.is_failed_call(status)).alias("fallidas"),
            count_if(rules.is_slow_call(col("canal"), duration)).alias("lentas"),
            F.max(duration).alias("maximo_ms"),
        )
        .withColumn("inicio", col("inicio.start"))
    )


def stream_service_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    instalments: int = DEFAULT_INSTALMENTS,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain failure and latency metrics per channel and service, over sliding ten-minute windows.

    One query deduplicates the call log, and a second aggregates its output.
    """
    area = work_area(spark, work_dir, "service-health")
    replay = TableReplay(
        area,
        data_dir,
        "llamada",
        "llamada_id",
        instalments,
        partial(conform, schema=_CALL_SCHEMA),
    )
    calls = BatchLog(area / "llamada", _CALL_SCHEMA)
    window_updates = aggregate_health_windows(calls.stream(), lateness)
    windows = LiveTable(
        area / "salud_servicio", window_updates, ["canal", "servicio", "inicio"]
    )
    replay.feed(
        deduplicating_consumer(replay.stream, area / "sin_copias", calls.append),
        windows.consumer(),
    )
    return windows.read()
