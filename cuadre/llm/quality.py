"""A text quality classifier: naive Bayes SVM (NBSVM) over hashed n-grams (Wang and Manning, 2012).

Each n-gram in a text is a binary feature, scaled by the log ratio of its frequency in good and bad texts. A linear
hinge-loss model is fitted on the scaled features. N-grams are built from both words and word *shapes*. Shapes encode
punctuation, case, length and repetition, so they detect low-quality text regardless of its vocabulary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuadre.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    distinct_pairs,
    build_list_array,
    run_start_mask,
    splitmix64,
)
from cuadre.llm.corpus import Columns, annotate
from cuadre.llm.svm import Calibration, Example, fit_linear_svm, sample_labelled_docs
from cuadre.llm.words import Words, unpack_string_array

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 48 << 20
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)

_HASH_BITS = 21
_NUM_FOLDS = 3
_MIN_DOCUMENTS = 3
_BYTE_SHAPES = np.array(
    [
        ord(
            "a"
            if c.islower() or not c.isascii()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class _Hyperplane:
    """A linear model whose ``weights`` already include the log-count ``ratios``. Examples are L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, text_idx: np.ndarray, features: np.ndarray, num_texts: int
    ) -> np.ndarray:
        norms = np.sqrt(np.bincount(text_idx, self.ratios[features] ** 2, num_texts))
        return (
            np.bincount(text_idx, self.weights[features], num_texts)
            / np.maximum(norms, 1e-9)
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. If either class had no examples, ``plane`` is None and every text scores ``prior``."""

    prior: float
    plane: _Hyperplane | None = None
    calibration: Calibration | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.plane is None:
            return np.full(len(texts), self.prior)
        return self.calibration.probability(
            self.plane.margins(*_extract_binary_features(texts), len(texts))[:, None]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train on ``labels`` ``(doc_id, label)``, where 1 is good, using at most ``max_rows`` and ``max_bytes`` of text.

    Sampling and n-gram extraction run in Spark (see ``sample_labelled_docs`` for label edge cases). Probabilities are
    calibrated on cross-validated margins, because log-count ratios overfit the texts they were computed from.
    """
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes)
    if not (sample.positives and sample.negatives):
        return QualityModel(sample.prior)

    def extract_features(texts: pa.Array) -> Columns:
        text_idx, features = _extract_binary_features(texts)
        return {
            "features": build_list_array(
                sizes_to_offsets(np.bincount(text_idx)), features.astype(np.int32)
            )
        }

    table = (
        annotate(sample.rows, extract_features, "features array<int>")
        .drop("text")
        .toArrow()
    )
    order = pc.sort_indices(
        table, [("label", "ascending"), ("doc_id", "ascending")]
    ).to_numpy()
    rows = [features.values.to_numpy() for features in table["features"]]
    rows, targets = [rows[i] for i in order], table["label"].to_numpy()[order]

    plane = _fit_hyperplane(rows, targets, cost)
    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        can_cross_validate = min(sample.positives, sample.negatives) >= 2 * _NUM_FOLDS
        fold_plane = (
            _fit_hyperplane([rows[i] for i in train_idx], targets[train_idx], cost)
            if can_cross_validate
            else plane
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = fold_plane.margins(np.zeros(len(rows[i]), int), rows[i], 1)[0]
    return QualityModel(sample.prior, plane, Calibration.fit(margins[:, None], targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, the probability that the full text is of good quality.

    Null and empty texts are scored as texts with no words. Rows are scored independently, so identical texts get the
    same score.
    """
    return annotate(docs, lambda texts: {"score": model.score(texts)}, "score double")


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, width: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0.

    Smoothing is proportional to the class totals, so an unseen feature favours neither class.
    """
    counts = np.zeros((2, width), np.float32)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True)
    frequencies = counts / totals + _MIN_DOCUMENTS / totals.min()
    return np.log(frequencies[1] / frequencies[0])


class _ScaledExamples(Sequence):
    """Training examples that are scaled lazily on access, so only their feature indices are held in memory."""

    def __init__(self, rows: Sequence[np.ndarray], ratios: np.ndarray):
        self._rows, self._ratios = rows, ratios

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, place: int) -> Example:
        columns = self._rows[place].astype(np.intp)
        values = self._ratios[columns].astype(np.float64)
        return columns, values / max(math.sqrt(values @ values), 1e-9)


def _fit_hyperplane(
    rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> _Hyperplane:
    ratios = log_count_ratios(rows, labels, 1 << _HASH_BITS)
    weights, bias = fit_linear_svm(
        _ScaledExamples(rows, ratios), labels, len(ratios), cost
    )
    return _Hyperplane(ratios, (weights * ratios).astype(np.float32), bias)


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs. One feature encodes the text's log-scaled word count."""
    words = Words(texts)
    word_hashes = words.hashes()
    text_idx = [np.arange(len(texts))]
    hashes = [splitmix64((2 * np.log2(words.counts + 2)).astype(np.uint64))]
    for tokens, widths in (
        (word_hashes, WORD_NGRAMS),
        (_hash_word_shapes(words, word_hashes), SHAPE_NGRAMS),
    ):
        rolling_hash = RollingHash(tokens)
        for width in widths:
            starts = words.window_starts(width)
            text_idx.append(words.owners[starts])
            hashes.append(rolling_hash.windows(starts, width))
    return distinct_pairs(
        np.concatenate(text_idx), np.concatenate(hashes) >> 64 - _HASH_BITS
    )


def _hash_word_shapes(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its character-class runs, its length bucket, and whether it or its line is a repeat."""
    data, offsets = unpack_string_array(words.vocabulary)
    char_classes = _BYTE_SHAPES[data]
    is_run_start = run_start_mask(char_classes)
    is_run_start[offsets[:-1]] = True
    run_offsets = sizes_to_offsets(is_run_start)[offsets]
    shape_hashes = RollingHash(
        splitmix64(char_classes[is_run_start].astype(np.uint64) + 1)
    ).windows(run_offsets[:-1], np.diff(run_offsets))
    shape_hashes += np.minimum(np.diff(offsets) // 3, 3).astype(np.uint64)

    line_starts = np.flatnonzero(run_start_mask(words.lines()))
    line_sizes = np.diff(line_starts, append=len(words))
    line_keys = RollingHash(word_hashes).windows(
        line_starts, line_sizes
    ) + words.owners[line_starts].astype(np.uint64)
    is_duplicate_line = np.ones(len(line_starts), bool)
    is_duplicate_line[np.unique(line_keys, return_index=True)[1]] = False
    repeats_previous = ~(run_start_mask(word_hashes) | run_start_mask(words.owners))
    return splitmix64(
        shape_hashes[words.codes]
        + (4 * repeats_previous + 8 * np.repeat(is_duplicate_line, line_sizes)).astype(
            np.uint64
        )
    )
