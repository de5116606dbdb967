"""Queries that run each corpus operator on a full stored table, given a Spark session and a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cuadre.llm import bpe, warc
from cuadre.llm.context_mixing import fit_context_mixing, score_context_mixing
from cuadre.llm.corpus import read_corpus, row_key, store, text_hash
from cuadre.llm.credentials import FIXED_PATTERNS, fit_guess_model, find_secrets
from cuadre.llm.decontamination import detect_contamination
from cuadre.llm.phrase_index import PhraseIndex
from cuadre.llm.quality import fit_quality, score_quality
from cuadre.llm.repetition import repetition_coverage
from cuadre.llm.simhash import find_near_duplicate_groups
from cuadre.llm.substrings import remove_repeated_passages
from cuadre.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cuadre.llm.unigram import fit_unigram, score_unigram
from cuadre.operators.keyed import join_lookup
from cuadre.storage import work_area

TOKENIZER_FILE = "byte_bpe_50k.json"
DECISION_THRESHOLD = 0.3

# (number of folds, fold held out from training) for each model.
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (5, 1)


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        _read_texts(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    return _select_predictions(
        score_toxicity(
            _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
        ),
        TOXICITY_FOLD,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus, returning each document's remaining text and what was removed."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "has_repeats", "removed_chars", "removed", "kept_text"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    metrics = repetition_coverage(_read_texts(spark, data_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *leading_cols, *(name for name in metrics.columns if name not in leading_cols)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of fixed-pattern secrets, plus all secret spans and their guess costs."""
    docs = _read_texts(spark, data_dir)
    kinds = [kind for kind, _, _ in FIXED_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    return find_secrets(docs, fit_guess_model(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        _digest(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
        col("secrets")["log10_guesses"].alias("log10_guesses"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive all pages under ``streams``, normalise those into ``archives``, and read every record back by offset."""
    warc_dir = work_area(spark, work_dir, "warc")
    warc.write_pages(
        read_corpus(spark, data_dir, "pages"), warc_dir / "streams", datetime.now(UTC)
    )
    warc.normalise_archives(warc_dir / "streams", warc_dir / "archives")
    return warc.read_pages(warc_dir / "archives").drop("payload")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _select_predictions(score_quality(docs, model), QUALITY_FOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item ids."""
    contamination = detect_contamination(
        PhraseIndex.build(_read_texts(spark, data_dir)),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model (``score``) and a unigram baseline."""
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", _is_held_out(*LANGUAGE_MODEL_FOLD)
    )
    train_docs = docs.filter(~col("held_out"))
    unigram = fit_unigram(train_docs)
    # Scoring with both models in one pass would require two Python workers per task.
    docs = docs.withColumn("key", row_key(text_hash()))
    mixing_scores = score_context_mixing(
        docs.select("key", "text"), fit_context_mixing(train_docs)
    ).drop("text")
    return join_lookup(
        score_unigram(docs, unigram),
        store(mixing_scores.dropDuplicates(["key"])).rows,
        ["key"],
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold_spec: tuple[int, int]
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(*fold_spec)).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, fold_spec: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(*fold_spec).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
