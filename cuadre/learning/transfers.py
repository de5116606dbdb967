"""Transfer models: rejection risk and per-payer anomaly detection."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    tanh,
    when,
    zeroifnull,
)

from cuadre.operators.keyed import join_lookup, union_by_name
from cuadre.operators.saga import COMPLETED, DECLINED
from cuadre.operators.settlement import with_opening_balances
from cuadre.sources.tables import read_table
from cuadre.storage import materialize

# Weight of the bank-wide prior, in pseudo-observations, when smoothing per-payer estimates.
_PRIOR_WEIGHT = 5


def _log_amount_to_balance_ratio() -> Column:
    """Return the log ratio of the amount to the source account's balance, with both clipped to a minimum of 1."""
    return log(greatest("monto", lit(1))) - log(greatest("apertura_origen", lit(1)))


def _risk_features() -> Column:
    balance = col("apertura_origen")
    account_missing = isnull("existe_origen") | isnull("existe_destino")
    flags = (
        account_missing,
        ~account_missing & (balance.isNull() | isnull("apertura_destino")),
        balance < 1,
    )
    # Bound the log ratio with tanh so that a few extreme outliers cannot flatten the fitted slope.
    numeric = (
        log(greatest("monto", lit(1))),
        when(balance >= 1, tanh(_log_amount_to_balance_ratio() / 2)),
    )
    return array(
        *(zeroifnull(feature.cast("double")) for feature in (*numeric, *flags))
    )


def learn_rejection_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 8, 28)
) -> DataFrame:
    """Fit a logistic regression on closed transfers dated before ``train_before`` and score all other transfers.

    All features are available at request time: the amount, its ratio to the source balance, and whether an account
    is missing, has a null balance or is empty. No outcome data leaks into the features.
    """
    transfers = with_opening_balances(
        read_table(spark, data_dir, "transferencia"),
        read_table(spark, data_dir, "cuenta"),
    )
    is_rejected = when(
        col("estado").isin(COMPLETED, DECLINED), col("estado") == DECLINED
    )
    is_train = col("entrena")
    examples = materialize(
        transfers.select(
            col("id").alias("transferencia_id"),
            _risk_features().alias("rasgos"),
            is_rejected.alias("rechazada"),
            (is_rejected.isNotNull() & (col("fecha") < train_before)).alias("entrena"),
        ),
        labelled=count_if(is_train),
        rejections=count_if(is_train & col("rechazada")),
    )
    features_df = examples.rows.withColumns(
        {
            "features": array_to_vector(col("rasgos")),
            "label": col("rechazada").cast("double"),
        }
    )
    num_labelled = examples.metrics["labelled"]
    num_rejected = examples.metrics["rejections"]
    if 0 < num_rejected < num_labelled:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="riesgo"
        )
        scored = regression.fit(features_df.filter(is_train)).transform(
            features_df.filter(~is_train)
        )
    else:
        scored = features_df.filter(~is_train).withColumn(
            "riesgo", lit((num_rejected + 1) / (num_labelled + 2))
        )
    return scored.select("transferencia_id", "riesgo", "rechazada")


def score_requests(
    requests: DataFrame, transfers: DataFrame, movements: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each request's anomaly score: its surprisal, in nats, given the payer's history.

    The score is the sum of three components. *Amount*: how far it lies above the payer's log-normal spending
    distribution, fitted on earlier transfers and outgoing movements. *Payee*: how unlikely the payer is to pay a new
    payee. *Balance*: the fraction of the balance it would use. Per-payer estimates are smoothed towards bank-wide
    priors, so payers with little history still get a reliable score. ``motivo`` names the largest component.
    """
    spending = union_by_name(
        [
            transfers.select("cuenta_origen", "monto"),
            movements.selectExpr("cuenta_id AS cuenta_origen", "-monto AS monto"),
        ]
    ).filter("monto > 0 AND cuenta_origen IS NOT NULL")
    log_amount = log("monto")
    payees = transfers.groupBy("cuenta_origen", "cuenta_destino").agg(
        count("*").alias("pagos_previos")
    )
    stats = materialize(
        spending.groupBy("cuenta_origen")
        .agg(
            count("*").alias("n"),
            F.sum(log_amount).alias("suma"),
            F.sum(log_amount * log_amount).alias("cuadrados"),
        )
        .join(
            payees.groupBy("cuenta_origen").agg(
                count("*").alias("destinos"), F.sum("pagos_previos").alias("pagos")
            ),
            "cuenta_origen",
            "full",
        ),
        mean=coalesce(F.sum("suma") / F.sum("n"), lit(0.0)),
        mean_square=coalesce(F.sum("cuadrados") / F.sum("n"), lit(1.0)),
        new_payee_share=coalesce(F.sum("destinos") / F.sum("pagos"), lit(1.0)),
    )

    def smoothed_mean(sum_col: str, count_col: str, prior: str) -> Column:
        return (zeroifnull(sum_col) + _PRIOR_WEIGHT * stats.metrics[prior]) / (
            zeroifnull(count_col) + _PRIOR_WEIGHT
        )

    mean = smoothed_mean("suma", "n", "mean")
    stddev = sqrt(
        greatest(
            smoothed_mean("cuadrados", "n", "mean_square") - mean * mean, lit(0.01)
        )
    )
    balances = accounts.selectExpr(
        "cuenta_id AS cuenta_origen", "saldo_final AS apertura_origen"
    )
    enriched_df = join_lookup(
        requests, stats.rows.join(balances, "cuenta_origen", "full"), ["cuenta_origen"]
    )
    features_df = join_lookup(
        enriched_df, payees, ["cuenta_origen", "cuenta_destino"]
    ).withColumns(
        {
            "desvio_monto": F.round(
                coalesce((log_amount - mean) / stddev, lit(0.0)), 6
            ),
            "destino_nuevo": isnull("pagos_previos"),
            "fraccion_saldo": F.round(
                when(col("monto") > 0, exp(_log_amount_to_balance_ratio())).otherwise(
                    0.0
                ),
                6,
            ),
        }
    )
    new_payee_probability = smoothed_mean("destinos", "pagos", "new_payee_share")
    components = {
        "MONTO_ATIPICO": F.pow(greatest("desvio_monto", lit(0.0)), 2) / 2,
        "DESTINO_NUEVO": when(
            col("destino_nuevo"), -log(new_payee_probability)
        ).otherwise(0.0),
        "VACIA_LA_CUENTA": -log1p(-least("fraccion_saldo", lit(0.9))),
    }
    top_component = greatest(
        *(
            struct(score.alias("nats"), lit(name).alias("name"))
            for name, score in components.items()
        )
    )
    return features_df.select(
        "solicitud_id",
        "cuenta_origen",
        "monto",
        "desvio_monto",
        "destino_nuevo",
        "fraccion_saldo",
        F.round(sum(components.values()), 6).alias("puntaje"),
        when(top_component["nats"] > 0, top_component["name"]).alias("motivo"),
    )


def learn_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pending request against its payer's stored history; a higher ``puntaje`` is more anomalous."""
    tables = ("solicitud_transferencia", "transferencia", "movimiento_anual", "cuenta")
    return score_requests(*(read_table(spark, data_dir, name) for name in tables))
