"""Approximate quantiles, distinct counts and heavy hitters computed with mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from cuadre.functions.dates import business_date
from cuadre.functions.money import MONEY_TYPE
from cuadre.operators.keyed import join_lookup
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.sources.tables import read_table
from cuadre.storage import materialize

# Quantile rank error is at most 1 / accuracy; these values keep it well below 0.005 and 0.001 respectively.
_LATENCY_ACCURACY = 1_000
_AMOUNT_ACCURACY = 5_000
_AMOUNT_PERCENTILES = {"p90": 0.9, "p99": 0.99}
# The sketch stores doubles, whose 15 significant digits preserve any amount below ten trillion to the cent.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_DISTINCT_REGISTER_BITS = 14


def _month() -> Column:
    return trunc("fecha", "month").alias("mes")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per channel, resource and business date, with a rank error below 0.005."""
    quantiles = percentile_approx("duracion_ms", [0.5, 0.95, 0.99], _LATENCY_ACCURACY)
    return (
        read_table(spark, data_dir, "llamada")
        .filter(isnotnull("duracion_ms"))
        .select(
            "llamada_id",
            "canal",
            "recurso",
            business_date("terminada_en").alias("fecha"),
            "duracion_ms",
        )
        .distinct()
        .groupBy("canal", "recurso", "fecha")
        .agg(
            count("*").alias("llamadas"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def approx_anomaly_thresholds(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate p90 and p99 amounts per month and type, and count the transactions above the anomaly threshold.

    The rank error of the estimates is below 0.001.
    """
    amount = col("monto")
    group_key = struct(_month(), "tipo").alias("grupo")
    transactions = (
        read_table(spark, data_dir, "transaccion")
        .dropna(subset=["fecha", "monto"])
        .select(group_key, amount)
    )
    estimates = transactions.groupBy("grupo").agg(
        count("*").alias("transacciones"),
        count_if(amount > policy.anomaly_threshold).alias("sobre_umbral"),
        percentile_approx(
            amount.cast("double"), list(_AMOUNT_PERCENTILES.values()), _AMOUNT_ACCURACY
        ).alias("cuantiles"),
    )
    estimates = materialize(
        estimates, largest=F.max(array_max(transform("cuantiles", F.abs)))
    )
    result = estimates.rows
    for i, (name, percentile) in enumerate(_AMOUNT_PERCENTILES.items()):
        estimate = col("cuantiles")[i]
        if (estimates.metrics["largest"] or 0) < _MAX_EXACT_DOUBLE_AMOUNT:
            result = result.withColumn(name, estimate.cast(MONEY_TYPE))
        else:
            exact_amounts = _resolve_exact_amounts(
                join_lookup(transactions, estimates.rows, ["grupo"]),
                estimate,
                percentile,
            )
            result = result.join(exact_amounts.toDF("grupo", name), "grupo")
    return result.select(
        "grupo.*", "transacciones", "sobre_umbral", *_AMOUNT_PERCENTILES
    )


def _resolve_exact_amounts(
    df: DataFrame, estimate: Column, percentile: float
) -> DataFrame:
    """Recover the exact decimal amount for each group's ``estimate``.

    Of the amounts that equal ``estimate`` when cast to double, select the one whose rank is nearest ``percentile``.
    """
    amount_as_double = col("monto").cast("double")
    candidate = when(amount_as_double == estimate, col("monto")).alias("monto")
    counts = (
        df.filter(amount_as_double <= estimate)
        .groupBy("grupo", "transacciones", candidate)
        .count()
    )
    reaches_target_rank = F.sum("count").over(
        Window.partitionBy("grupo").orderBy("monto")
    ) >= percentile * col("transacciones")
    ranked = counts.withColumn("enough", when(reaches_target_rank, col("monto")))
    return ranked.groupBy("grupo").agg(coalesce(F.min("enough"), F.max("monto")))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts per month and, by merging monthly sketches, over the trailing twelve months."""
    monthly_sketches = (
        read_table(spark, data_dir, "movimiento_anual")
        .dropna(subset=["cuenta_id", "fecha"])
        .groupBy(_month())
        .agg(
            count("*").alias("movimientos"),
            hll_sketch_agg("cuenta_id", _DISTINCT_REGISTER_BITS).alias("cuentas"),
        )
    )
    is_report_month = col("atraso") == 0
    return (
        monthly_sketches.withColumn("atraso", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("mes", "atraso").alias("mes"))
        .agg(
            F.max(when(is_report_month, col("movimientos"))).alias("movimientos"),
            F.max(when(is_report_month, hll_sketch_estimate("cuentas"))).alias(
                "activas_mes"
            ),
            hll_sketch_estimate(hll_union_agg("cuentas")).alias("activas_12_meses"),
        )
        .filter(isnotnull("movimientos"))
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least one percent of all movements, in one scan and without a shuffle by account.

    A frequent-items sketch that tracks 4096 accounts has an error below 0.1 percent of the total. A threshold of
    0.9 percent therefore includes every account with at least one percent and none with less than 0.8 percent.
    """
    return (
        read_table(spark, data_dir, "movimiento_anual")
        .filter(isnotnull("cuenta_id"))
        .agg(
            expr("approx_top_k(cuenta_id, 128, 4096)").alias("frecuentes"),
            count("*").alias("total"),
        )
        .select(inline("frecuentes").alias("cuenta_id", "movimientos"), "total")
        .filter(col("movimientos") * 1000 >= col("total") * 9)
    )
