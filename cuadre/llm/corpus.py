"""Spark helpers shared by all corpus operators: reading, row keys, materialization and batched text processing."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.llm.arrays import chunk_by_size
from cuadre.sources.tables import table_folder
from cuadre.storage import Materialized, materialize_table

# Bytes of text that a task processes at a time. Its intermediate arrays use about 20x as much memory.
BATCH_BYTES = 4 << 20

_SPLIT_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning if it has too few input splits for the available cores."""
    folder = table_folder(spark, data_dir, name)
    df = spark.read.parquet(folder.path)
    num_cores = spark.sparkContext.defaultParallelism
    num_files, size_bytes = folder.usage()
    return (
        df.repartition(num_cores)
        if max(num_files, size_bytes / _SPLIT_BYTES) < num_cores / 2
        else df
    )


def sanitized_text(column: str = "text") -> Column:
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``. Unlike a row number, it is retry-safe."""
    return xxhash64(sanitized_text())


def row_key(hash_col: Column) -> Column:
    """Build a null-safe join key from ``doc_id`` and the row's ``text_hash``."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), hash_col.alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        sanitized_text().alias("text"),
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in this context finishes, instead of at the next garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def store(df: DataFrame, **metrics: Column) -> Materialized:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with freeing_shuffles(df.sparkSession):
        return materialize_table(df, **metrics)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _text_chunks(texts: pa.Array, limit: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def apply_text_udf(measure: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Apply ``measure`` to batches of texts in an Arrow UDF, returning its output columns as one struct per text."""
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _text_chunks(texts, BATCH_BYTES):
                yield pa.record_batch(
                    measure(texts[chunk]), output_schema
                ).to_struct_array()

    return text_udf(sanitized_text())


def annotate(
    docs: DataFrame, measure: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns from ``apply_text_udf`` to ``docs``. Only the text is sent to Python, and there is no shuffle."""
    temp_col = unique_column_name(docs)
    output_cols = {field: col(temp_col)[field] for field in arrow_schema(schema).names}
    return (
        docs.withColumn(temp_col, apply_text_udf(measure, schema))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` with about ``batch_bytes`` of text. It may return any number of rows."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _text_chunks(batch["text"], batch_bytes):
                yield pa.record_batch(func(batch[chunk]), output_schema)

    return df.mapInArrow(map_partition, schema)
