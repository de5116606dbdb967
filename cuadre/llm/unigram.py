"""A smoothed unigram language model whose vocabulary may be far larger than one machine's memory.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended. The most frequent words
are looked up in a size-limited broadcast table. Only the remaining words go through a join, which avoids hot keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from cuadre.llm.arrays import sizes_to_offsets, build_list_array
from cuadre.llm.corpus import Columns, apply_text_udf, store, unique_column_name
from cuadre.llm.vocabulary import filter_most_frequent, word_counts
from cuadre.llm.words import Words
from cuadre.operators.keyed import join_lookup

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_LENGTH = 64
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare array<string>"
)


@dataclass(frozen=True)
class UnigramModel:
    """``counts`` has one ``(word, count)`` row per word. ``tokens`` and ``types`` include end-of-text (``ends``)."""

    counts: DataFrame
    ends: int
    tokens: int
    types: int


def fit_unigram(docs: DataFrame) -> UnigramModel:
    """Count the tokens in every row. Null and empty texts contribute only an end-of-text token."""
    counts = store(word_counts(docs), words=F.sum("count"))
    num_docs = docs.count()
    return UnigramModel(
        counts.rows,
        num_docs,
        (counts.metrics["words"] or 0) + num_docs,
        counts.size + min(num_docs, 1),
    )


def score_unigram(
    docs: DataFrame, model: UnigramModel, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Drop ``text`` and add or replace the columns ``n_tokens``, ``n_known`` and ``unigram_log10``.

    The score sums ``log10((count + 0.5) / (tokens + 0.5 * (types + 1)))`` over a text's tokens. Null and empty texts
    have only the end-of-text token. Duplicate rows and rows with null ids are preserved.
    """
    short_words = model.counts.filter(
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        filter_most_frequent(short_words, broadcast_words).toArrow()
    )
    partial_col = unique_column_name(docs)
    partial_df = docs.withColumn(
        partial_col,
        apply_text_udf(
            _make_broadcast_scorer(lambda: broadcast_counts.value, model.ends),
            _PARTIAL_SCORE_SCHEMA,
        ),
    ).drop("text")
    row_id_col = f"{partial_col}row"
    rare_col = f"{partial_col}found"
    partial_df = store(
        partial_df.withColumn(row_id_col, monotonically_increasing_id())
    ).rows
    broadcast_counts.destroy()

    rare_df = join_lookup(
        partial_df.select(row_id_col, explode(col(partial_col)["rare"]).alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    gain = F.sum(log10(col("count") / SMOOTHING + 1))
    rare_df = rare_df.groupBy(row_id_col).agg(
        struct(count("*").alias("n_known"), gain.alias("gain")).alias(rare_col)
    )
    partial_score = col(partial_col)
    log_total = math.log10(model.tokens + SMOOTHING * (model.types + 1))
    output_columns = {
        "n_tokens": partial_score["n_tokens"],
        "n_known": partial_score["n_known"]
        + coalesce(col(rare_col)["n_known"], lit(0)),
        "unigram_log10": partial_score["log_counts"]
        + coalesce(col(rare_col)["gain"], lit(0))
        - partial_score["n_tokens"] * log_total,
    }
    return (
        partial_df.join(rare_df, row_id_col, "left")
        .withColumns(output_columns)
        .drop(partial_col, row_id_col, rare_col)
    )


def _make_broadcast_scorer(
    get_frequent_counts: Callable[[], pa.Table], num_docs: int
) -> Callable[[pa.Array], Columns]:
    """Build a scorer for frequent words. Others are listed in ``rare`` and count as unknown until the join matches."""

    def score_batch(texts: pa.Array) -> Columns:
        words = Words(pc.ascii_lower(texts))
        frequent_counts = get_frequent_counts()
        vocab_indices = (
            pc.index_in(
                frequent_counts["word"].cast(pa.large_string()), words.vocabulary
            )
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.zeros(len(words.vocabulary) + 1, np.int64)
        counts[vocab_indices] = frequent_counts["count"].to_numpy()
        is_known = (counts > 0)[words.codes]
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.total(is_known) + min(num_docs, 1),
            "log_counts": words.total(np.log10(counts + SMOOTHING)[words.codes])
            + math.log10(num_docs + SMOOTHING),
            "rare": build_list_array(
                sizes_to_offsets(words.total(~is_known)),
                words.strings.filter(~is_known).cast(pa.string()),
            ),
        }

    return score_batch
