"""Read legacy exports as numbered raw lines, from a line table or directly from a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from cuadre.operators.keyed import join_lookup
from cuadre.operators.ordered import add_running_totals
from cuadre.sources.layouts import Layout
from cuadre.sources.tables import read_for_parsing
from cuadre.storage import materialize


def read_lines(
    spark: SparkSession, data_dir: str, layout: Layout, csv_dir: str | None = None
) -> DataFrame:
    """Read an export's lines from the files in ``csv_dir`` if given, otherwise from its line table."""
    return (
        read_csv_lines(spark, csv_dir)
        if csv_dir
        else read_for_parsing(spark, data_dir, layout.source)
    )


def read_csv_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read every line of the UTF-8 files in a folder, including headers and blank lines.

    ``linea`` is the line number within a file, and ``secuencia`` the line number across all files sorted by path. That
    order determines the first duplicate and the latest correction. Large files are still read in parallel: each file
    split is numbered independently, then offset by the line count of the preceding splits.
    """
    raw = spark.read.text(str(csv_dir)).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("contenido"),
    )
    lines = materialize(raw).rows
    splits = materialize(
        lines.groupBy("path", "split").agg(
            F.max("row").alias("last_row"), count("*").alias("n")
        )
    )
    file_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    offsets = add_running_totals(
        splits.rows, [], ["path", "split"], {"through": col("n")}, splits.size
    ).select(
        "path",
        "split",
        file_name.alias("archivo"),
        (col("through") - col("last_row")).alias("overall"),
        (
            F.sum("n").over(Window.partitionBy("path").orderBy("split"))
            - col("last_row")
        ).alias("in_file"),
    )
    return join_lookup(lines, offsets, ["path", "split"], "inner").select(
        (col("row") + col("overall")).alias("secuencia"),
        "archivo",
        (col("row") + col("in_file")).cast("int").alias("linea"),
        "contenido",
    )
