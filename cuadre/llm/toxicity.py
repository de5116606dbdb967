"""Toxicity classifier: a sentence-level SVM with a subsequence kernel and Nystroem approximation.

The kernel between two sentences sums a power of the subsequence kernel over all pairs of their distinct words. Two
degrees are combined: a low one that tolerates inserted characters, and a high one that separates toxic words from
similar harmless ones. Both are approximated with the Nystroem method using single-word sentences as landmarks, so a
sentence's margin is a sum over its words and each distinct word in a batch is scored only once.

Labels are per document. Every sentence of a clean document is clean, while a toxic document is represented by its
top-scoring sentences. Training alternates between selecting those sentences and refitting, as in multiple-instance
learning (Andrews et al., 2002).
"""

import random
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, log, rpad, xxhash64

from cuadre.llm.arrays import (
    sizes_to_offsets,
    distinct_pairs,
    expand_ranges,
    build_list_array,
    unpack_list_array,
    run_start_mask,
)
from cuadre.llm.corpus import Columns, annotate, map_batches, apply_text_udf, store
from cuadre.llm.string_kernel import Landmarks
from cuadre.llm.svm import (
    Calibration,
    TrainingSample,
    fit_linear_svm,
    sample_labelled_docs,
)
from cuadre.llm.words import Words
from cuadre.operators.keyed import join_lookup

MAX_TRAINING_ROWS = 12_000
MAX_TRAINING_BYTES = 40 << 20
NUM_LANDMARKS = 512
SENTENCE_WORDS = 32

_LONGEST_WORD, _LONGEST_TRAINING_WORD = 256, 64
_SPELLED_OUT_LETTERS = 4
_TOP_K_SENTENCES = 3
_PREFIX_LENGTHS = (3, 4, 5, 7)
_CACHE_BYTES = 16 << 20


class _Sentences:
    """A batch of texts split into sentences, each a set of lower-cased words with non-letters removed.

    A sentence ends at a line break, at ``.``, ``!`` or ``?``, or after ``SENTENCE_WORDS`` words. Overlong words are
    split into chunks. Each ``(members, codes)`` pair links a sentence index to a word index in ``vocabulary``, and
    ``owners`` holds the text index of each sentence.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts := pc.utf8_lower(texts))
        if (words.ends - words.starts).max(initial=0) > _LONGEST_WORD:
            words = Words(
                pc.replace_substring_regex(
                    texts, rf"[^\s\v]{{{_LONGEST_WORD}}}", r"\0 "
                )
            )
        self.word_counts = words.counts
        ends_sentence = pc.match_substring_regex(
            words.vocabulary, r"""..[.!?]["')]*$"""
        ).to_numpy(zero_copy_only=False)
        starts_sentence = run_start_mask(words.lines())
        starts_sentence[1:] |= ends_sentence[words.codes[:-1]]
        positions = np.arange(len(words))
        starts_sentence = (
            positions - np.maximum.accumulate(positions * starts_sentence)
        ) % SENTENCE_WORDS == 0
        self.owners = words.owners[starts_sentence]
        self.vocabulary, codes = _normalize_vocabulary(words)
        self.members, self.codes = distinct_pairs(np.cumsum(starts_sentence) - 1, codes)


def _normalize_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Strip non-letters and rejoin words that are s p e l l e d out, returning the new vocabulary and word codes."""
    letters_only = pc.replace_substring_regex(words.vocabulary, r"[^\p{L}\p{M}]+", "")
    codes = words.codes.copy()
    is_single_letter = (pc.utf8_length(letters_only).to_numpy() == 1)[codes]
    run_starts = np.flatnonzero(
        run_start_mask(is_single_letter) | run_start_mask(words.owners)
    )
    run_lengths = np.diff(run_starts, append=len(words))
    is_spelled_out = is_single_letter[run_starts] & (
        run_lengths >= _SPELLED_OUT_LETTERS
    )
    run_ids, positions = expand_ranges(
        run_starts[is_spelled_out], run_lengths[is_spelled_out]
    )
    joined = pc.binary_join(
        build_list_array(
            sizes_to_offsets(run_lengths[is_spelled_out]),
            letters_only.take(codes[positions]).cast(pa.string()),
        ),
        "",
    )
    codes[positions] = len(letters_only) + run_ids
    merged = pa.concat_arrays(
        [letters_only, joined.cast(letters_only.type)]
    ).dictionary_encode()
    return merged.dictionary, merged.indices.to_numpy()[codes]


def _polynomial_kernels(similarities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the degree-3 and degree-12 polynomial kernels of ``similarities``."""
    cubic = similarities * similarities * similarities
    return cubic, np.square(np.square(cubic))


class _KernelSvm:
    """A fitted kernel SVM with one row of landmark ``coefficients`` for each of the two kernel degrees."""

    def __init__(self, landmarks: Landmarks, coefficients: np.ndarray, bias: float):
        self._landmarks = landmarks
        self._coefficients = coefficients.astype(np.float32)
        self._bias = bias
        self._seen_words = pa.array([], pa.large_string())
        self._seen_scores = np.zeros(0)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the margin contributions of distinct ``words``. Each task caches scores until its cache is full."""
        scores = np.full(len(words) + 1, np.nan)
        scores[pc.index_in(self._seen_words, words).fill_null(-1).to_numpy()] = (
            self._seen_scores
        )
        cache_misses = np.flatnonzero(np.isnan(scores[:-1]))
        batch_scores = [np.zeros(0)]
        for batch in Landmarks.batches(words.take(cache_misses)):
            low_degree, high_degree = _polynomial_kernels(
                self._landmarks.similarities(batch)
            )
            batch_scores.append(
                np.vecdot(low_degree, self._coefficients[0])
                + np.vecdot(high_degree, self._coefficients[1])
            )
        # Quantise the scores so that a sentence's total does not depend on summation order.
        scores[cache_misses] = np.round(np.concatenate(batch_scores) * 2**24) / 2**24
        if self._seen_words.nbytes < _CACHE_BYTES:
            self._seen_words = pa.concat_arrays(
                [self._seen_words, words.take(cache_misses)]
            )
            self._seen_scores = np.append(self._seen_scores, scores[cache_misses])
        return scores[:-1]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        sentences = _Sentences(texts)
        return _aggregate_sentence_scores(sentences, self._alarms(sentences)[0])

    def examine(self, texts: pa.Array) -> Columns:
        """Return each text's calibration features and top-scoring sentences, with words in descending score order."""
        sentences = _Sentences(texts)
        hinge_scores, margins, word_scores = self._alarms(sentences)
        order = np.lexsort((-margins, sentences.owners))
        text_starts = np.searchsorted(sentences.owners, sentences.owners)
        ranks = np.arange(len(order)) - text_starts
        selected = np.sort(
            order[
                (ranks == 0)
                | (ranks < _TOP_K_SENTENCES)
                & (hinge_scores[order] > 0.6 * hinge_scores[order[text_starts]])
            ]
        )

        word_indices = np.flatnonzero(np.isin(sentences.members, selected))
        word_indices = word_indices[
            np.lexsort((-word_scores[word_indices], sentences.members[word_indices]))
        ]
        words = pc.utf8_slice_codeunits(
            sentences.vocabulary.take(sentences.codes[word_indices]),
            0,
            _LONGEST_TRAINING_WORD,
        )
        top_sentences = build_list_array(
            np.append(
                np.searchsorted(sentences.members[word_indices], selected),
                len(word_indices),
            ),
            words,
        )
        return {
            "evidence": _aggregate_sentence_scores(sentences, hinge_scores).tolist(),
            "worst": build_list_array(
                np.searchsorted(sentences.owners[selected], np.arange(len(texts) + 1)),
                top_sentences,
            ),
        }

    def _alarms(
        self, sentences: _Sentences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sentence's hinge loss against the clean class, its margin, and the scores of its words."""
        word_scores = self.word_scores(sentences.vocabulary)[sentences.codes]
        margins = (
            np.bincount(sentences.members, word_scores, len(sentences.owners))
            + self._bias
        )
        return np.maximum(margins + 1, 0), margins, word_scores


def _aggregate_sentence_scores(sentences: _Sentences, scores: np.ndarray) -> np.ndarray:
    """Return log-scaled features per text: the maximum sentence score, the top-k sum and the length-normalised total.

    Scores below 1 are squared, and none of the three features grows with the length of a harmless text.
    """
    text_indices = sentences.owners
    num_texts = len(sentences.word_counts)
    scores = (scores * np.minimum(scores, 1))[np.lexsort((-scores, text_indices))]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    max_score, top_k_sum, total = (
        np.bincount(text_indices, scores * (ranks < k), num_texts)
        for k in (1, _TOP_K_SENTENCES, len(text_indices))
    )
    return np.log1p(
        np.column_stack(
            [max_score, top_k_sum, total * 200 / (sentences.word_counts + 100)]
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If either class has no training words, ``machine`` is None and all texts score ``prior``."""

    prior: float
    machine: _KernelSvm | None = None
    calibration: Calibration | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.machine is None:
            return np.full(len(texts), self.prior)
        return self.calibration.probability(self.machine.evidence(texts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = NUM_LANDMARKS,
    cost: float = 0.3,
    refits: int = 2,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on ``labels`` ``(doc_id, label)``, where 1 is toxic, using at most ``max_rows`` and ``max_bytes`` of text.

    Three quarters of the ``landmarks`` are the words most associated with toxic documents; the rest are the most
    similar words from clean documents. The sample is scored in Spark, and only each document's top-scoring sentences
    are collected (see ``sample_labelled_docs`` for label edge cases). Toxic sentences are augmented by inserting a
    character into their top-scoring word.
    """
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes)
    toxic_words = (
        _top_toxic_words(sample, landmarks * 3 // 4)
        if sample.positives and sample.negatives
        else {}
    )
    if not toxic_words:
        return ToxicityModel(sample.prior)
    strengths = np.array(list(toxic_words.values()))
    scored = _score_sample(
        sample,
        _KernelSvm(
            Landmarks(list(toxic_words)), np.stack([0 * strengths, strengths**2]), -1.0
        ),
    )
    # The model cannot predict a toxic label for a text without letters, so such rows would only flatten the calibration.
    has_letters = np.array(
        [
            all(words[0] for words in top_sentences)
            for top_sentences in scored["worst"].to_pylist()
        ]
    )
    calibration_mask = has_letters | (scored["label"].to_numpy() == 0)
    hard_negatives = Counter(
        words[0]
        for words in _top_sentences_for_label(scored, 0)
        if words[0] not in toxic_words
    )
    basis = Landmarks(
        [
            *toxic_words,
            *(word for word, _ in hard_negatives.most_common(landmarks // 4)),
        ]
    )

    negatives = {()}
    for _ in range(refits):
        negatives |= {
            tuple(sorted(words)) for words in _top_sentences_for_label(scored, 0)
        }
        # Skip sentences whose top-scoring word has no letters: they have no toxic word to train on or augment.
        positives = [words for words in _top_sentences_for_label(scored, 1) if words[0]]
        svm = _fit_kernel_svm(
            basis,
            positives + _augment_with_insertions(positives),
            sorted(negatives | _half_word_negatives(positives)),
            cost,
        )
        scored = _score_sample(sample, svm)
    scored = scored.filter(calibration_mask)
    features = np.array(scored["evidence"].to_pylist())
    return ToxicityModel(
        sample.prior, svm, Calibration.fit(features, scored["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the probability that the whole text is toxic.

    Null and empty texts score the same as texts whose sentences all have zero hinge loss. Rows are scored
    independently, so identical texts get identical scores.
    """
    return annotate(docs, lambda texts: {"score": model.score(texts)}, "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
    return docs.filter(
        apply_text_udf(lambda texts: {"score": model.score(texts)}, "score double")[
            "score"
        ]
        < threshold
    )


def _top_toxic_words(sample: TrainingSample, limit: int) -> dict[str, float]:
    """Return the words most associated with toxic documents, ranked by word and prefix log-count ratios."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences(batch["text"])
        text_indices, codes = distinct_pairs(
            sentences.owners[sentences.members], sentences.codes
        )
        vocab_size = len(sentences.vocabulary)
        toxic_counts = np.bincount(
            codes, batch["label"].to_numpy()[text_indices], vocab_size
        ).astype(np.int64)
        return {
            "word": sentences.vocabulary,
            "toxic": toxic_counts,
            "clean": np.bincount(codes, minlength=vocab_size) - toxic_counts,
        }

    partial_counts = map_batches(
        sample.rows, count_doc_frequencies, "word string, toxic bigint, clean bigint"
    )
    partial_counts = partial_counts.filter(
        F.length("word").between(1, _LONGEST_TRAINING_WORD)
    )
    doc_frequencies = store(
        partial_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    ).rows

    def log_ratio(toxic_count: Column, clean_count: Column) -> Column:
        return log(
            (toxic_count + 1) / (clean_count * sample.positives / sample.negatives + 1)
        )

    prefixes = doc_frequencies.withColumn(
        "stem",
        explode(array([rpad("word", length, " ") for length in _PREFIX_LENGTHS])),
    )
    prefix_ratios = prefixes.groupBy("stem").agg(
        log_ratio(F.sum("toxic"), F.sum("clean")).alias("family")
    )
    word_ratio = log_ratio(col("toxic"), col("clean"))
    candidates = join_lookup(prefixes.filter(word_ratio > 0), prefix_ratios, ["stem"])
    strengths = candidates.groupBy("word").agg(
        F.max(word_ratio + col("family")).alias("strength")
    )
    return dict(
        strengths.orderBy(desc("strength"), xxhash64("word")).limit(limit).collect()
    )


def _score_sample(sample: TrainingSample, svm: _KernelSvm) -> pa.Table:
    scored = annotate(
        sample.rows, svm.examine, "evidence array<double>, worst array<array<string>>"
    )
    return scored.drop("text").toArrow().sort_by("doc_id")


def _top_sentences_for_label(scored: pa.Table, label: int) -> list[tuple[str, ...]]:
    return [
        tuple(words)
        for words in unpack_list_array(
            scored.filter(pc.field("label") == label)["worst"]
        )[1].to_pylist()
    ]


def _augment_with_insertions(sentences: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    rng, augmented = random.Random(0), []
    for top_word, *other_words in sentences:
        position = rng.randrange(1, max(len(top_word), 2))
        inserted_char = rng.choice(
            [top_word[position - 1], rng.choice(string.ascii_lowercase)]
        )
        augmented.append(
            (top_word[:position] + inserted_char + top_word[position:], *other_words)
        )
    return augmented


def _half_word_negatives(sentences: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Build negative examples from halves of toxic words, which are usually harmless but may not be in the sample."""
    toxic_words = {top_word for top_word, *_ in sentences}
    halves = {
        half
        for word in toxic_words
        for half in (word[: (len(word) + 1) // 2], word[len(word) // 2 :])
    }
    return {(half,) for half in halves - toxic_words}


def _fit_kernel_svm(
    basis: Landmarks, positives: list[tuple], negatives: list[tuple], cost: float
) -> _KernelSvm:
    """Fit an SVM on Nystroem features: landmark kernel values times the inverse square root of the Gram matrix."""
    inverse_roots = [
        _matrix_inverse_sqrt(gram)
        for gram in _polynomial_kernels(basis.similarities(pa.array(basis.words)))
    ]
    sentences = positives + negatives
    features = np.zeros((len(sentences), 2, len(basis)), np.float32)
    for start in range(0, len(sentences), 128):
        offsets, words = unpack_list_array(
            pa.array(sentences[start : start + 128], pa.list_(pa.string()))
        )
        positions = np.arange(len(words))
        membership = (
            (offsets[:-1, None] <= positions) & (positions < offsets[1:, None])
        ).astype(np.float32)
        for kernel_index, kernel in enumerate(
            _polynomial_kernels(basis.similarities(words))
        ):
            features[start : start + 128, kernel_index] = (
                membership @ kernel @ inverse_roots[kernel_index]
            )

    examples = [(slice(None), row.reshape(-1)) for row in features]
    weights, bias = fit_linear_svm(
        examples, np.arange(len(sentences)) < len(positives), 2 * len(basis), cost
    )
    coefficients = np.stack(
        [
            inverse_root @ kernel_weights
            for inverse_root, kernel_weights in zip(
                inverse_roots, weights.reshape(2, -1)
            )
        ]
    )
    return _KernelSvm(basis, coefficients.astype(np.float32), bias)


def _matrix_inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    return (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + 1e-3) @ eigenvectors.T
    ).astype(np.float32)
