"""Access control and service health reports built from the log of channel-to-service calls.

The log may contain duplicate calls. Duplicates are identical in every column, so each report selects the call id and
the few columns it needs, then deduplicates that projection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cuadre.functions import rules
from cuadre.functions.dates import business_date
from cuadre.operators.ordered import add_running_totals, add_rolling_totals
from cuadre.sources.tables import read_table
from cuadre.storage import materialize

# A circuit breaker opens when its window has the minimum number of calls and the failure or slow-call rate reaches
# its threshold.
BREAKER_WINDOW = 10
BREAKER_MINIMUM_CALLS = 5
FAILURE_THRESHOLD_PERCENT = 50
ATM_FAILURE_THRESHOLD_PERCENT = 34
SLOW_CALL_THRESHOLD_PERCENT = 50


def access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each call for an account was authorized, and the reason."""
    return (
        read_table(spark, data_dir, "llamada")
        .filter(col("recurso") != "transacciones")
        .select(
            "llamada_id",
            "usuario",
            "canal",
            "cuenta_id",
            rules.access_decision().alias("decision"),
        )
        .distinct()
        .withColumn("permitido", rules.is_access_granted(col("decision")))
    )


def request_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call count and the mean and maximum latency in seconds per channel, service and status code."""
    return (
        read_table(spark, data_dir, "llamada")
        .select("llamada_id", "canal", "servicio", "codigo", "duracion_ms")
        .distinct()
        .groupBy("canal", "servicio", "codigo")
        .agg(
            count("*").alias("llamadas"),
            count("duracion_ms").alias("medidas"),
            (avg("duracion_ms") / 1000).alias("promedio_s"),
            (F.max("duracion_ms") / 1000).alias("maximo_s"),
        )
    )


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each call where the last ten calls for its channel and service would have opened the circuit breaker."""
    status = col("codigo")
    calls = materialize(
        read_table(spark, data_dir, "llamada")
        .filter(~status.eqNullSafe(rules.BUSY_STATUS))
        .select(
            "llamada_id",
            "canal",
            "servicio",
            "terminada_en",
            rules.is_failed_call(status).cast("int").alias("fallida"),
            rules.is_slow_call(col("canal"), col("duracion_ms"))
            .cast("int")
            .alias("lenta"),
        )
        .distinct()
    )
    measures = {"ventana": lit(1), "fallidas": col("fallida"), "lentas": col("lenta")}
    rolling_counts = add_rolling_totals(
        calls.rows,
        ["canal", "servicio"],
        ["terminada_en", "llamada_id"],
        measures,
        BREAKER_WINDOW,
        calls.size,
    )
    n_calls, n_failed, n_slow = (col(name) for name in measures)
    failure_threshold = when(
        col("canal") == "cajero", ATM_FAILURE_THRESHOLD_PERCENT
    ).otherwise(FAILURE_THRESHOLD_PERCENT)
    is_unhealthy = (n_failed * 100 >= n_calls * failure_threshold) | (
        n_slow * 100 >= n_calls * SLOW_CALL_THRESHOLD_PERCENT
    )
    return rolling_counts.select(
        "llamada_id",
        "canal",
        "servicio",
        *(col(name).cast("int") for name in measures),
        ((n_calls >= BREAKER_MINIMUM_CALLS) & is_unhealthy).alias("abrir"),
    )


def peak_concurrent_calls(
    spark: SparkSession, data_dir: str, limit: int = 20, web_transfers_limit: int = 5
) -> DataFrame:
    """Compute peak concurrency and the number of calls at or above the limit per channel, service and business date.

    A call's concurrency is the number of calls in flight when it starts, including itself. Calls rejected as busy or
    without a positive duration are excluded. To avoid a self-join, start and end events are netted per timestamp and
    accumulated as a running total.
    """
    end_us = unix_micros("terminada_en")
    duration_ms = col("duracion_ms").cast("bigint")
    events = (
        struct(time_us.alias("instante"), lit(delta).alias("cambio"))
        for time_us, delta in ((end_us - 1000 * duration_ms, 1), (end_us, -1))
    )
    group_keys = ["canal", "servicio"]
    deltas = materialize(
        read_table(spark, data_dir, "llamada")
        .filter((duration_ms > 0) & ~col("codigo").eqNullSafe(rules.BUSY_STATUS))
        .select("llamada_id", *group_keys, "terminada_en", "duracion_ms")
        .distinct()
        .select(*group_keys, inline(array(*events)))
        .groupBy(*group_keys, "instante")
        .agg(
            F.sum("cambio").alias("cambio"),
            count_if(col("cambio") > 0).alias("inicios"),
        )
    )
    running_totals = add_running_totals(
        deltas.rows, group_keys, ["instante"], {"carga": col("cambio")}, deltas.size
    )
    start_time = timestamp_micros("instante")
    concurrency = col("carga")
    is_web_transfer = (col("canal") == "web") & (col("servicio") == "transferencias")
    effective_limit = when(is_web_transfer, web_transfers_limit).otherwise(limit)
    return (
        running_totals.filter(col("inicios") > 0)
        .groupBy(*group_keys, business_date(start_time).alias("fecha"))
        .agg(
            F.sum("inicios").alias("llamadas"),
            F.max(concurrency).alias("pico"),
            min_by(start_time, struct(-concurrency, "instante")).alias("pico_en"),
            effective_limit.alias("limite"),
            F.sum(
                when(concurrency >= effective_limit, col("inicios")).otherwise(0)
            ).alias("al_limite"),
        )
    )
