"""Array idioms that the operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every element of the given ranges: which range it belongs to, and its value."""
    bounds = sizes_to_offsets(sizes)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(bounds[-1]) + (starts - bounds[:-1])[owners]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most ``limit``; a larger item is a chunk of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of non-negative 32-bit numbers, sorted."""
    packed = np.sort(major.astype(np.int64) << 32 | minor.astype(np.int64))
    packed = packed[run_start_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the windows of ``width`` that begin at ``starts``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + width, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers in which each output bit depends on all input bits (SplitMix64)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class RollingHash:
    """Polynomial hashes of any window of a sequence of hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._prefixes = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def windows(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._prefixes[starts + width] - self._prefixes[starts])
            * self._inverses[starts]
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair of nodes. ``roots`` names the smallest node of each node's set, before and after."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def build_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def unpack_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The bounds and the concatenated elements of an Arrow column of lists; a null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
