"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002), evaluated against fixed landmarks.

Similarity is based on shared three-character subsequences, which need not be contiguous. Each skipped character
multiplies an occurrence's weight by ``DECAY``, and occurrences that skip more than ``MAX_GAPS`` are pruned. Inserting a
character therefore only down-weights the subsequences it interrupts. Each end of a word is padded with a boundary
character.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.llm.arrays import (
    sizes_to_offsets,
    chunk_by_size,
    expand_ranges,
    run_start_mask,
    splitmix64,
)
from cuadre.llm.words import unpack_string_array

DECAY = 0.7
MAX_GAPS = 2

_SUBSEQUENCE_OFFSETS = list(combinations(range(1, 3 + MAX_GAPS), 2))
_KEY_BITS, _GAP_BITS = 44, 3
_FILTER_BITS = 20
_CHARACTERS_PER_BATCH = 4096


class Landmarks:
    """A small set of reference words with an inverted index of their subsequences, for scoring other words."""

    def __init__(self, words: list[str]):
        self.words = words
        word_idx, keys, weights = _subsequence_features(pa.array(words, pa.string()))
        order = np.argsort(keys, kind="stable")
        self._owners = word_idx[order]
        self._weights = weights[order]
        self._keys, posting_counts = np.unique(
            np.append(keys, 1 << _KEY_BITS), return_counts=True
        )
        self._bounds = sizes_to_offsets(posting_counts)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[keys >> _KEY_BITS - _FILTER_BITS] = True

    def __len__(self) -> int:
        return len(self.words)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the normalised kernel matrix (words by landmarks), with values from 0 to 1. See ``batches``."""
        word_idx, keys, weights = _subsequence_features(words)
        candidates = np.flatnonzero(self._filter[keys >> _KEY_BITS - _FILTER_BITS])
        key_idx = np.searchsorted(self._keys, keys[candidates])
        posting_counts = (self._bounds[key_idx + 1] - self._bounds[key_idx]) * (
            self._keys[key_idx] == keys[candidates]
        )
        hits, posting_idx = expand_ranges(self._bounds[key_idx], posting_counts)
        flat_idx = (word_idx[candidates] * len(self))[hits] + self._owners[posting_idx]
        scores = np.bincount(
            flat_idx,
            weights[candidates][hits] * self._weights[posting_idx],
            len(words) * len(self),
        )
        return scores.astype(np.float32).reshape(len(words), len(self))

    @staticmethod
    def batches(words: pa.Array) -> list[pa.Array]:
        """Split ``words`` into batches whose similarity matrices fit in the CPU cache."""
        return [
            words[chunk]
            for chunk in chunk_by_size(
                pc.binary_length(words).to_numpy() + 2, _CHARACTERS_PER_BATCH
            )
        ]


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors as arrays of word index, subsequence hash and weight."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        unpack_string_array(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_idx = np.repeat(np.arange(len(words)), lengths + 2)
    padded = np.zeros(len(word_idx), np.uint64)
    padded[expand_ranges(sizes_to_offsets(lengths + 2)[:-1] + 1, lengths)[1]] = (
        code_points
    )

    packed = []
    for second, third in _SUBSEQUENCE_OFFSETS:
        starts = np.flatnonzero(word_idx[:-third] == word_idx[third:])
        keys = splitmix64(
            padded[starts] << 42
            | padded[starts + second] << 21
            | padded[starts + third]
        )
        packed.append(
            (word_idx[starts] << _KEY_BITS | (keys >> 64 - _KEY_BITS).view(np.int64))
            << _GAP_BITS
            | third - 2
        )
    packed = np.sort(np.concatenate(packed))

    is_run_start = run_start_mask(packed >> _GAP_BITS)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1,
        (DECAY ** np.arange(MAX_GAPS + 1))[packed & (1 << _GAP_BITS) - 1],
    )
    features = packed[is_run_start] >> _GAP_BITS
    word_idx = features >> _KEY_BITS
    return (
        word_idx,
        features & (1 << _KEY_BITS) - 1,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )
