"""Repetition quality filters, based on the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, try_divide, when

from cuadre.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    window_coverage_mask,
    splitmix64,
)
from cuadre.llm.corpus import Columns, annotate
from cuadre.llm.words import Words, byte_isin

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Character fractions count only characters inside words.

    The line and n-gram defaults come from Rae et al., 2021.
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    duplicate_lines: float = 0.30
    duplicate_line_chars: float = 0.20
    duplicate_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def repetition_coverage(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and filter results to ``docs``. Words are case-sensitive and split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and characters in ``SYMBOLS``.
    - ``n_lines``, ``n_dup_lines``, ``dup_line_chars``: counts of non-blank lines, those that duplicate an earlier
      line, and the word characters in those duplicates.
    - ``n_repeat_words``: words covered by any occurrence of a repeated trigram.
    - ``dup_<n>gram_chars``: word characters covered by n-grams that occurred earlier in the text.
    - ``base_failed``: too few words, or too many repeated words. ``failed_rules``: the other limits exceeded.
    - ``kept``: all checks passed. A fraction equal to its limit passes.

    Null and empty texts have zero counts and fail the minimum word count. Each row is evaluated independently on its
    full text, so duplicate rows get the same result. Existing columns with these names are replaced.
    """
    widths = sorted(limits.duplicate_ngram_chars)
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in widths))
    )
    ratio_rules = {
        "n_dup_lines": ("n_lines", limits.duplicate_lines),
        "dup_line_chars": ("word_chars", limits.duplicate_line_chars),
        **{
            f"dup_{n}gram_chars": ("word_chars", limits.duplicate_ngram_chars[n])
            for n in widths
        },
    }
    violations = [
        when(try_divide(metric, total) > limit, metric)
        for metric, (total, limit) in ratio_rules.items()
    ]
    too_short = col("n_words") < limits.min_words
    too_repetitive = 100 * col("n_repeat_words") > limits.repeat_words_percent * col(
        "n_words"
    )
    return (
        annotate(docs, partial(_compute_repetition_metrics, widths=widths), schema)
        .withColumns(
            {
                "base_failed": too_short | too_repetitive,
                "failed_rules": array_compact(array(violations)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _compute_repetition_metrics(texts: pa.Array, widths: list[int]) -> Columns:
    words = Words(texts)
    word_lengths = words.characters(words.starts, words.ends)
    symbol_positions = np.flatnonzero(byte_isin(words.data, SYMBOLS))
    repeated_starts, duplicate_starts = _find_repeated_ngrams(
        words, {_REPEAT_WIDTH, *widths}
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        **_compute_line_metrics(Words(texts, b"\n"), words, word_lengths),
        "n_repeat_words": words.total(
            window_coverage_mask(
                repeated_starts[_REPEAT_WIDTH], _REPEAT_WIDTH, len(words)
            )
        ),
        **{
            f"dup_{n}gram_chars": words.total(
                word_lengths * window_coverage_mask(duplicate_starts[n], n, len(words))
            )
            for n in widths
        },
    }


def _find_repeated_ngrams(
    words: Words, widths: set[int]
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Return the starts of n-grams repeated within a text, keyed by width: all occurrences, and all but the first.

    An n-gram can only repeat if its prefix does, so each width hashes only the positions found by the previous width.
    """
    rolling_hash = RollingHash(words.hashes())
    salts = splitmix64(words.owners.astype(np.uint64))
    text_ends = words.bounds[1:][words.owners]
    starts = np.arange(len(words))
    repeated_starts = {}
    duplicate_starts = {}
    for width in sorted(widths):
        starts = starts[starts + width <= text_ends[starts]]
        hashes = rolling_hash.windows(starts, width) ^ salts[starts]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        repeated_starts[width] = starts = starts[is_repeated]
        duplicate_starts[width] = np.delete(
            starts, np.unique(ngram_ids[is_repeated], return_index=True)[1]
        )
    return repeated_starts, duplicate_starts


def _compute_line_metrics(
    lines: Words, words: Words, word_lengths: np.ndarray
) -> Columns:
    char_offsets = sizes_to_offsets(word_lengths)
    line_lengths = (
        char_offsets[np.searchsorted(words.starts, lines.ends)]
        - char_offsets[np.searchsorted(words.starts, lines.starts)]
    )
    is_duplicate = line_lengths > 0
    is_duplicate[np.unique(lines.owners << 32 | lines.codes, return_index=True)[1]] = (
        False
    )
    return {
        "n_lines": lines.total(line_lengths > 0),
        "n_dup_lines": lines.total(is_duplicate),
        "dup_line_chars": lines.total(line_lengths * is_duplicate),
    }
