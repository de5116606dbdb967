"""Vectorised tokenisation of text batches, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from cuadre.llm.arrays import sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"


def unpack_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``unpack_string_array``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class Words:
    """A batch of texts split into words on ASCII separators, with words indexed across the whole batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``t`` contains ``counts[t]`` words, from index
    ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.text_bounds = unpack_string_array(texts)
        self._inside = ~byte_isin(self.data, separators)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        return build_string_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def lines(self) -> np.ndarray:
        """Return a non-decreasing line id for each word, unique to each line of each text."""
        return (
            np.searchsorted(np.flatnonzero(self.data == ord("\n")), self.starts)
            + self.owners
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + width <= self.bounds[1:][self.owners]
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points between each pair of byte offsets."""
        continuation_counts = np.searchsorted(
            self._continuation_bytes, ends
        ) - np.searchsorted(self._continuation_bytes, starts)
        return ends - starts - continuation_counts

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.bincount(self.owners, word_values, len(self.counts))
        return sums.astype(np.float64 if word_values.dtype.kind == "f" else np.int64)
