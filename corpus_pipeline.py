"""Prepare training data: filter toxic, duplicate and contaminated documents, redact secrets, and tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns. Rows with null or empty text are treated as clean and as near duplicates of each other.
Rows with null or duplicate ids are evaluated on their own text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from cuadre.llm import bpe
from cuadre.llm.corpus import read_corpus, unique_column_name, sanitized_text
from cuadre.llm.credentials import fit_guess_model, redact_secrets
from cuadre.llm.decontamination import drop_contaminated
from cuadre.llm.queries import DECISION_THRESHOLD, load_tokenizer, train_toxicity_model
from cuadre.llm.simhash import drop_near_duplicates
from cuadre.llm.toxicity import drop_toxic
from cuadre.storage import work_area


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No documents are dropped."""
    hash_col = unique_column_name(docs)
    redacted = redact_secrets(
        docs.withColumn(hash_col, xxhash64("text")), fit_guess_model(docs)
    )
    if "n_chars" in docs.columns:
        changed = xxhash64("text") != col(hash_col)
        redacted = redacted.withColumn(
            "n_chars", when(changed, length("text")).otherwise(col("n_chars"))
        )
    return redacted.drop(hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decoded_ok``.

    Existing columns with those names are overwritten, and any ``decoded`` column is dropped.
    """
    new_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "decoded_ok": col("decoded") == sanitized_text(),
    }
    return (
        bpe.round_trip(docs, load_tokenizer())
        .withColumns(new_cols)
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each output to ``<stage>.parquet`` in a work area."""
    area = work_area(spark, work_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((area / f"{name}.parquet").path)
        docs = read_corpus(spark, area.path, name)
    return docs
