"""Graph analysis of accounts connected by transfers or by matching attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from cuadre.functions.money import total
from cuadre.operators.clearing import REFUSED_BY, Limit, clear
from cuadre.operators.components import connected_components
from cuadre.operators.enrichment import ACCOUNT_DEDUP_KEY, mark_duplicates
from cuadre.operators.keyed import top_n_per_key, join_lookup
from cuadre.operators.saga import COMPLETED
from cuadre.plans.ingest import materialize_written
from cuadre.sources.layouts import ACCOUNTS
from cuadre.sources.tables import read_table


def _read_completed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers = read_table(spark, data_dir, "transferencia")
    return transfers.filter(
        (col("estado") == COMPLETED) & (col("cuenta_origen") != col("cuenta_destino"))
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into review cases, linking them transitively by lines with equal name, balance, age and type.

    Each line is linked only to its first match, which yields the same connected components as linking every pair.
    """
    lines = mark_duplicates(
        materialize_written(spark, data_dir, ACCOUNTS).rows,
        ACCOUNT_DEDUP_KEY,
        "cuenta_id",
    )
    components = connected_components(
        lines.selectExpr("cuenta_id AS a", "duplicado_de AS b")
    )
    clusters = components.groupBy("label").agg(
        F.min("node").alias("caso"), count("*").alias("cuentas")
    )
    return join_lookup(components, clusters, ["label"], "inner").select(
        col("node").alias("cuenta_id"), "caso", "cuentas"
    )


def transfer_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by completed transfers, with each group's size and total amount transferred."""
    transfers = _read_completed_transfers(spark, data_dir)
    components = connected_components(
        transfers.selectExpr("cuenta_origen AS a", "cuenta_destino AS b")
    )
    outgoing_totals = transfers.groupBy(col("cuenta_origen").alias("node")).agg(
        F.sum("monto").alias("monto")
    )
    groups = (
        components.join(outgoing_totals, "node", "left")
        .groupBy("label")
        .agg(
            F.min("node").alias("grupo"),
            count("*").alias("cuentas"),
            total("monto").alias("monto_grupo"),
        )
    )
    return join_lookup(components, groups, ["label"], "inner").select(
        col("node").alias("cuenta_id"), "grupo", "cuentas", "monto_grupo"
    )


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by funds from currently overdrawn accounts, with the earliest arrival and its transfer.

    A transfer propagates the funds if its source account is overdrawn or received them strictly earlier. This is
    modelled as a clearing problem with one reusable token, so paths of any length are traced without a pass per hop.
    """
    overdrawn = (
        read_table(spark, data_dir, "cuenta")
        .filter("saldo_final < 0")
        .select("cuenta_id")
    )
    transfers = join_lookup(
        _read_completed_transfers(spark, data_dir).select(
            "id", "cuenta_origen", "cuenta_destino", "creada_en"
        ),
        overdrawn.selectExpr("cuenta_id AS cuenta_origen", "1 AS es_fuente"),
        ["cuenta_origen"],
    )
    reachability_limit = Limit(
        "not reached", need=1, opening=coalesce("es_fuente", lit(0)), reusable=True
    )
    traced = clear(
        transfers,
        "cuenta_origen",
        ["creada_en"],
        [reachability_limit],
        payee="cuenta_destino",
    ).rows
    arrivals = traced.filter(isnull(REFUSED_BY)).selectExpr(
        "cuenta_destino AS cuenta_id",
        "creada_en AS alcanzada_en",
        "id AS transferencia_id",
        "cuenta_origen AS desde_cuenta",
    )
    earliest_arrivals = top_n_per_key(
        arrivals, ["cuenta_id"], ["alcanzada_en", "transferencia_id"]
    )
    return earliest_arrivals.join(overdrawn, "cuenta_id", "left_anti")
