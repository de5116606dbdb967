"""Forecast the ledger's daily volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    unix_date,
    zeroifnull,
)

from cuadre.operators.summaries import summarise_days
from cuadre.sources.tables import read_table
from cuadre.storage import materialize

_MIN_DAYS = 14


def learn_daily_volume(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Forecast debit and credit totals using one intercept per weekday and a shared linear trend.

    The least-squares fit has a closed form: the trend is the pooled within-weekday slope, and each weekday's line
    passes through its own means. Fitting therefore needs only two small aggregations over the daily totals, with
    days that have no transactions filled with 0.
    """
    daily_totals = materialize(
        summarise_days(read_table(spark, data_dir, "transaccion"))
    ).rows
    date_spine = (
        daily_totals.agg(F.min("fecha").alias("first"), F.max("fecha").alias("last"))
        .filter(datediff("last", "first") + 1 >= _MIN_DAYS)
        .select(explode(sequence(unix_date("first"), unix_date("last"))).alias("dia"))
    )
    totals_by_side = create_map(
        lit("debito"), "total_debitos", lit("credito"), "total_creditos"
    )
    series = date_spine.join(
        daily_totals.withColumn("dia", unix_date("fecha")), "dia", "left"
    ).select("dia", explode(totals_by_side).alias("lado", "monto"))

    day = col("dia")
    amount = zeroifnull("monto").cast("double")
    weekday_stats = series.groupBy("lado", pmod(day, lit(7))).agg(
        avg(day).alias("mean_day"),
        avg(amount).alias("level"),
        regr_sxy(amount, day).alias("sxy"),
        regr_sxx(amount, day).alias("sxx"),
        F.max(day).alias("latest"),
    )
    side_window = Window.partitionBy("lado")
    return (
        weekday_stats.withColumn(
            "trend", F.sum("sxy").over(side_window) / F.sum("sxx").over(side_window)
        )
        .withColumn(
            "dia",
            explode(sequence(col("latest") + 7, col("latest") + 7 * weeks, lit(7))),
        )
        .select(
            "lado",
            date_from_unix_date(day).alias("fecha"),
            (col("level") + col("trend") * (day - col("mean_day"))).alias(
                "monto_previsto"
            ),
        )
    )
