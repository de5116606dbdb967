"""SimHash near-duplicate detection using the anchor points of a covering code (Afrati et al., 2012).

Every bit vector lies within the covering radius of a codeword, its *home* anchor. Replicating each fingerprint to all
anchors within that radius plus the distance threshold therefore sends it to the home anchor of every near duplicate.

Over all 64 bits, a code with enough anchors to keep buckets small would need many thousands of replicas of each
fingerprint. However, fingerprints within Hamming distance d are within d // 2 on at least one half, so each half is
covered separately by the 31-bit Hamming code plus a free 32nd bit, which has radius 1 and 2^27 anchors. At d = 4 each
half maps to about 171 anchors. Anchors are sharded by their leading bits, so a fingerprint is shuffled once per shard
rather than once per anchor.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from cuadre.llm.arrays import (
    sizes_to_offsets,
    chunk_by_size,
    expand_ranges,
    build_list_array,
    union_sets,
)
from cuadre.llm.corpus import (
    Columns,
    annotate,
    select_keyed_texts,
    row_key,
    store,
    text_hash,
    unique_column_name,
)
from cuadre.llm.tiling import assign_tiles
from cuadre.llm.words import Words
from cuadre.operators.components import connected_components
from cuadre.operators.keyed import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
INDEXED_PER_TILE = 32_768

_HASH_SEED = 42
_PROBES_PER_INDEXED = 16
_FEWEST_SHARD_BITS, _MOST_SHARD_BITS = 4, 26
_BATCH_SIZE = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column: the bitwise majority of each document's XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words is a single
    shingle, and a text with no words has fingerprint zero. Tied bits resolve to 0.
    """
    return annotate(
        docs, partial(_compute_simhash, width=shingle_words), "fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates into connected components and return ``(doc_id, fingerprint, component_id)`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    component. It is null only if all ids in the component are null. Null and empty texts have fingerprint zero and are
    matched like any other. Rows that share an id are each grouped by their own text. Other columns are ignored.
    """
    fingerprinted, components = _compute_components(docs, shingle_words, max_distance)
    component_ids = components.select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    return join_lookup(fingerprinted, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with all its columns.

    See ``find_near_duplicate_groups`` for how groups are formed.
    """
    _, components = _compute_components(docs, shingle_words, max_distance)
    key = unique_column_name(docs)
    distinct = docs.withColumn(key, row_key(text_hash())).dropDuplicates([key])
    return distinct.join(
        components.filter("is_first").select(col("first").alias(key)), key, "semi"
    ).drop(key)


def build_near_duplicate_edges(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    indexed_per_tile: int = INDEXED_PER_TILE,
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``count`` is the number of distinct fingerprints. Skewed shards are split into tiles, and each tile emits a
    spanning forest instead of all matching pairs.
    """
    required_bits = math.ceil(math.log2(1 + 2 * count / indexed_per_tile))
    code = _CoveringCode(
        max_distance // 2, min(max(required_bits, _FEWEST_SHARD_BITS), _MOST_SHARD_BITS)
    )

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for half in (0, 1):
                row_idx, shards, is_home = code.shards(_fingerprint_half(values, half))
                yield pa.record_batch(
                    {
                        "group": shards * 2 + half,
                        "member": values[row_idx],
                        "probe": is_home,
                    }
                )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_per_anchor(tile, code, max_distance)

    replicas = fingerprints.select("fingerprint").mapInArrow(
        replicate, "group bigint, member bigint, probe boolean"
    )
    tiled = assign_tiles(
        replicas, indexed_per_tile, indexed_per_tile * _PROBES_PER_INDEXED
    )
    return tiled.groupBy("group", "tile").applyInArrow(
        compare_tile, "a bigint, b bigint"
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and a lookup from each fingerprint to the key of its component's ``first`` row."""
    fingerprinted = store(
        compute_fingerprints(select_keyed_texts(docs), shingle_words).drop("text")
    ).rows
    sort_key = struct(
        isnull("doc_id").alias("nameless"), row_key(col("text_hash")).alias("key")
    )
    distinct = store(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("place"))
    )
    labels = connected_components(
        store(
            build_near_duplicate_edges(distinct.rows, distinct.size, max_distance)
        ).rows
    )

    labelled = join_lookup(
        distinct.rows, labels.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    representatives = labelled.groupBy("label").agg(F.min("place").alias("least"))
    components = join_lookup(labelled, representatives, ["label"]).select(
        "fingerprint",
        col("least.key").alias("first"),
        (col("place") == col("least")).alias("is_first"),
    )
    return fingerprinted, store(components).rows


def _compute_simhash(texts: pa.Array, width: int) -> Columns:
    words = Words(pc.ascii_lower(texts))
    all_words = build_list_array(
        np.array([0, len(words)]), words.strings.cast(pa.binary())
    )
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    doc_idx, first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    ends = offsets[np.minimum(first_words + width, words.bounds[1:][doc_idx])] - 1
    digest, seed = xxhash.xxh64_intdigest, _HASH_SEED
    hashes = np.array(
        [
            digest(joined[a:b], seed)
            for a, b in zip(offsets[first_words].tolist(), ends.tolist())
        ],
        np.uint64,
    )

    has_words = shingle_counts > 0
    starts = sizes_to_offsets(shingle_counts)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[has_words] |= (2 * votes > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def _fingerprint_half(fingerprints: np.ndarray, half: int) -> np.ndarray:
    return fingerprints >> 32 * half & 0xFFFFFFFF


class _CoveringCode:
    """Covering code whose anchors are the 32-bit values with a zero *syndrome* (the XOR of the set bit positions).

    A flip mask turns a value into an anchor if and only if both have the same syndrome, so all low-weight masks are
    precomputed and sorted by syndrome, then by the shard bits they flip.
    """

    RADIUS = 1

    def __init__(self, threshold: int, shard_bits: int):
        self._shift = 32 - shard_bits
        weights = range(self.RADIUS + threshold + 1)
        flips = np.array(
            [
                sum(1 << bit for bit in bits)
                for n in weights
                for bits in combinations(range(32), n)
            ]
        )
        self._flips = np.sort(self.syndrome(flips) << 32 | flips)
        self._moves = np.unique(self._flips >> self._shift) << self._shift

    @staticmethod
    def syndrome(values: np.ndarray) -> np.ndarray:
        parity_masks = [
            sum(1 << bit for bit in range(32) if bit >> digit & 1) for digit in range(5)
        ]
        parities = [
            np.bitwise_count(values & mask).astype(np.int64) & 1
            for mask in parity_masks
        ]
        return sum(parity << digit for digit, parity in enumerate(parities))

    def home(self, values: np.ndarray) -> np.ndarray:
        return values ^ (1 << self.syndrome(values) & ~1)

    def shards(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input index, shard and home-shard flag for each shard with an anchor in range of a value."""
        value_idx, shard_flips = self._between(
            self._moves, self.syndrome(values) << 32, 1 << 32
        )
        shards = (values[value_idx] ^ shard_flips) >> self._shift
        return (
            value_idx,
            shards,
            shards == (self.home(values) >> self._shift)[value_idx],
        )

    def anchors(self, values: np.ndarray, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the input index and anchor for each anchor of ``shard`` in range of a value."""
        lower_bounds = (
            self.syndrome(values) << 32 | (values >> self._shift ^ shard) << self._shift
        )
        value_idx, flips = self._between(self._flips, lower_bounds, 1 << self._shift)
        return value_idx, values[value_idx] ^ flips

    @staticmethod
    def _between(
        sorted_keys: np.ndarray, lower_bounds: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(sorted_keys, lower_bounds)
        range_idx, key_idx = expand_ranges(
            starts, np.searchsorted(sorted_keys, lower_bounds + width) - starts
        )
        return range_idx, sorted_keys[key_idx] & 0xFFFFFFFF


def _compare_per_anchor(
    tile: pa.Table, code: _CoveringCode, max_distance: int
) -> pa.Table:
    """Index fingerprints by home anchor and compare them with all fingerprints replicated to that anchor."""
    shard, half = divmod(tile["group"][0].as_py(), 2)
    fingerprints, nodes = np.unique(tile["member"].to_numpy(), return_inverse=True)
    halves = _fingerprint_half(fingerprints, half)
    is_home = tile["probe"].to_numpy()
    indexed_nodes = nodes[is_home][np.argsort(code.home(halves[nodes[is_home]]))]
    home_anchors = code.home(halves[indexed_nodes])

    roots = np.arange(len(fingerprints))
    for query_nodes in np.array_split(nodes[~is_home], 1 + len(nodes) // 8192):
        query_idx, anchors = code.anchors(halves[query_nodes], shard)
        starts = np.searchsorted(home_anchors, anchors)
        bucket_sizes = np.searchsorted(home_anchors, anchors, "right") - starts
        for chunk in chunk_by_size(bucket_sizes, _BATCH_SIZE):
            anchor_idx, candidate_idx = expand_ranges(
                starts[chunk], bucket_sizes[chunk]
            )
            left = query_nodes[query_idx[chunk]][anchor_idx]
            right = indexed_nodes[candidate_idx]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )
