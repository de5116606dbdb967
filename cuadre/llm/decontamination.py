"""Benchmark contamination detection, using phrase search over a positional index of the training documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from cuadre.llm.corpus import row_key, text_hash, unique_column_name
from cuadre.llm.phrase_index import PhraseIndex, tokenize_for_index

WINDOW_WORDS = 10


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word n-grams of each ``(item_id, text)`` item. Items shorter than ``ngram_size`` are kept whole."""
    items = benchmark.select(
        col("item_id").alias("phrase_id"), tokenize_for_index().alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select("phrase_id", explode(ngrams).alias("words"))


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by any benchmark n-gram match, allowing up to ``slop`` inserted words.
    ``item_ids`` lists the matched items, sorted as strings. Null and empty texts, in documents or items, have no words
    and never match. Duplicate documents each get a row, duplicate items count once, and an item with a null id counts
    toward ``n_hit`` but is not listed. Other columns are ignored.
    """
    matches = index.search(extract_benchmark_ngrams(benchmark, ngram_size), slop)
    preceding = (
        Window.partitionBy("segment", "ordinal")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy("segment", "ordinal")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("phrase_id")).alias("item_ids"),
        )
    )
    return index.documents.join(hits, ["segment", "ordinal"], "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``detect_contamination``, preserving all columns."""
    join_key = unique_column_name(docs)
    contaminated = detect_contamination(
        PhraseIndex.build(docs), benchmark, ngram_size, slop
    ).filter("contaminated")
    contaminated_keys = contaminated.select(row_key(col("text_hash")).alias(join_key))
    return (
        docs.withColumn(join_key, row_key(text_hash()))
        .join(contaminated_keys, join_key, "anti")
        .drop(join_key)
    )
