"""Movement type classification and account segmentation by movement behaviour."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    lit,
    log,
    log10,
    log1p,
    signum,
    split,
    stddev_pop,
    zeroifnull,
)

from cuadre.functions.text import lower_ascii
from cuadre.operators.summaries import movement_type
from cuadre.sources.layouts import MOVEMENT_TYPES
from cuadre.sources.tables import read_table
from cuadre.storage import materialize

_NUM_HASHED_FEATURES = 2**14
_FALLBACK_TYPE = "compra"


def _tokenize_movement() -> Column:
    """Tokenize the description, prefix the first token with the amount's sign, and append its order of magnitude."""
    sign = coalesce(signum("monto").cast("string"), lit("none"))
    tokens = split(concat_ws("|", sign, lower_ascii(col("descripcion"))), " ")
    return array_append(
        tokens,
        concat_ws(" ", lit("digits"), floor(log10(F.abs("monto"))).cast("string")),
    )


def learn_movement_type(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Fit naive Bayes in one pass on labelled movements before ``train_before`` and predict the type of the rest."""
    movements = read_table(spark, data_dir, "movimiento_anual").withColumn(
        "tipo_real", movement_type()
    )
    is_train = coalesce(
        isnotnull("tipo_real") & (col("fecha") < train_before), lit(False)
    )
    classes = sorted(
        movements.filter(is_train).agg(collect_set("tipo_real")).first()[0]
    )
    if not classes:
        fallback = [
            lit(_FALLBACK_TYPE).alias("tipo_predicho"),
            lit(1 / len(MOVEMENT_TYPES)).alias("confianza"),
        ]
        return movements.select("id", "tipo_real", *fallback)

    hashing_tf = HashingTF(
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    features_df = hashing_tf.transform(
        movements.withColumn("tokens", _tokenize_movement())
    )
    label = array_position(lit(classes), col("tipo_real")) - 1
    model = NaiveBayes().fit(features_df.filter(is_train).withColumn("label", label))
    return model.transform(features_df.filter(~is_train)).select(
        "id",
        "tipo_real",
        get(lit(classes), col("prediction").cast("int")).alias("tipo_predicho"),
        array_max(vector_to_array(col("probability"))).alias("confianza"),
    )


def learn_account_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster active accounts with k-means on four standardised movement features."""
    type_col = movement_type()
    features = {
        "actividad": log(count("*")),
        "magnitud": log1p(
            F.sum(F.abs(zeroifnull("monto"))).cast("double") / count("*")
        ),
        "cuota_depositos": count_if(type_col == "deposito") / count("*"),
        "cuota_retiros": count_if(type_col == "retiro") / count("*"),
    }
    accounts = materialize(
        read_table(spark, data_dir, "movimiento_anual")
        .groupBy("cuenta_id")
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .join(read_table(spark, data_dir, "cuenta"), "cuenta_id", "left_semi")
        .sortWithinPartitions("cuenta_id"),
        **{f"mean_{name}": avg(name) for name in features},
        **{f"spread_{name}": stddev_pop(name) for name in features},
    )
    if accounts.size == 0:
        return accounts.rows.withColumn("segmento", lit(0))

    stats = accounts.metrics
    standardised = [
        (col(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in features
    ]
    features_df = accounts.rows.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(
        k=num_segments, seed=0, maxIter=40, tol=0.01, predictionCol="segmento"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
