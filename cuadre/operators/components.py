"""Connected components of a graph of account numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cuadre.operators import kernels
from cuadre.operators.keyed import join_lookup
from cuadre.operators.slices import single_task_row_limit
from cuadre.storage import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, label)`` row per node in the edges ``(a, b)``, where the label identifies its component.

    Each iteration merges every node into the neighbour with the lowest hash, itself included (randomised
    contraction: Boegeholz, Brand and Todor, 2020). This removes a constant fraction of the nodes for any topology,
    so chains take O(log n) iterations and a high-degree node costs only a map-side minimum. Once the remaining edges
    fit in a single task, that task labels them, and the labels are propagated back through the iterations.
    """
    remaining_edges = materialize_table(_normalize_edges(edges))
    node_mappings = []
    while not node_mappings or remaining_edges.size > single_task_row_limit(
        edges.sparkSession
    ):
        mapping = materialize_table(
            _min_neighbour_labels(remaining_edges.rows, seed=len(node_mappings))
        ).rows
        node_mappings.append(mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges.rows, "a", mapping), "b", mapping
        )
        remaining_edges = materialize_table(_normalize_edges(contracted_edges))

    labels = remaining_edges.rows.coalesce(1).mapInArrow(
        kernels.label_components, "node bigint, label bigint"
    )
    for mapping in reversed(node_mappings):
        labels = materialize_table(_relabel_nodes(mapping, "label", labels)).rows
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def node_hash(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(node_hash("a") <= node_hash("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("candidate")
    )
    return candidates.groupBy("node").agg(
        min_by("candidate", node_hash("candidate")).alias("label")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(col("node").alias(node_col), col("label").alias("_label"))
    return (
        join_lookup(df, lookup_df, [node_col])
        .withColumn(node_col, coalesce("_label", node_col))
        .drop("_label")
    )
