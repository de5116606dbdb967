"""Link near-duplicate paragraphs: MinHash LSH finds candidates, and exact Jaccard on word shingles verifies them.

The members of a bucket are first compared with its *leader*, the member with the most copies. Those that match are
connected through the leader and need no pairwise comparison, so a large cluster of near duplicates takes linear time.
The rest are compared with every member, tile by tile. Bucket sizes are not capped, and no edge between two components
is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    shiftleft,
    shiftrightunsigned,
)

from cuadre.llm.arrays import (
    RollingHash,
    chunk_by_size,
    distinct_pairs,
    run_start_mask,
    splitmix64,
    union_sets,
)
from cuadre.llm.corpus import BATCH_BYTES, store
from cuadre.llm.tiling import assign_tiles
from cuadre.llm.words import Words
from cuadre.operators.keyed import join_lookup

MEMBERS_PER_TILE = 2048

_COLUMNS_PER_BATCH = 1024


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for bands of ``band_rows`` MinHashes.

    The band count is chosen so that a pair with similarity ``threshold`` collides with probability at least ``recall``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    band_rows: int = 4

    @property
    def bands(self) -> int:
        miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    def buckets(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of bucket keys, one per band, for each slice of ``shingles`` beginning at ``starts``."""
        multipliers = (
            splitmix64(np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64))
            | 1
        )
        keys = np.zeros((len(starts), self.bands), np.uint64)
        for hash_idx, multiplier in enumerate(multipliers):
            band = hash_idx // self.band_rows
            keys[:, band] = splitmix64(
                keys[:, band] + np.minimum.reduceat(shingles * multiplier, starts)
            )
        return keys.view(np.int64)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, shingle id) pairs."""
        words = Words(pc.ascii_lower(texts))
        starts = words.window_starts(self.shingle_words)
        hashes = RollingHash(words.hashes()).windows(starts, self.shingle_words)
        return distinct_pairs(
            words.owners[starts],
            pa.array(hashes).dictionary_encode().indices.to_numpy(),
        )

    def similar(
        self,
        intersection_sizes: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        return (
            intersection_sizes / (left_sizes + right_sizes - intersection_sizes)
            >= self.threshold
        )


def find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return ``(bucket, member, leader, size)`` for buckets with more than one member.

    ``paragraphs`` has the columns ``(member, copies, buckets)``.
    """
    memberships = paragraphs.select(
        explode("buckets").alias("bucket"), "member", "copies"
    )
    priority = shiftleft(least("copies", lit(1 << 14)), 48) + shiftrightunsigned(
        "member", 16
    )
    buckets = memberships.groupBy("bucket").agg(
        max_by("member", priority).alias("leader"), count("*").alias("size")
    )
    shared_buckets = store(buckets.filter(col("size") > 1)).rows
    return store(
        join_lookup(memberships.drop("copies"), shared_buckets, ["bucket"], "inner")
    ).rows


def build_similarity_edges(
    collisions: DataFrame,
    texts: DataFrame,
    banding: LshBanding,
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all similar pairs in ``collisions``.

    ``collisions`` comes from ``find_bucket_collisions``, and ``texts`` has the columns ``(member, text)``.
    """
    non_leaders = collisions.filter(col("member") != col("leader"))
    pairs = join_lookup(
        non_leaders.select("member", "leader").distinct(), texts, ["member"]
    )
    pairs = join_lookup(pairs, texts.toDF("leader", "leader_text"), ["leader"])

    def match_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.add(
                pc.binary_length(batch["text"]), pc.binary_length(batch["leader_text"])
            )
            yield from (
                _filter_similar_pairs(batch[chunk], banding)
                for chunk in chunk_by_size(sizes.to_numpy(), BATCH_BYTES)
            )

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, banding)
            for batch in _rebatch_by_tile(batches)
        )

    leader_edges = store(
        pairs.mapInArrow(match_leaders, "member bigint, leader bigint")
    ).rows
    candidates = join_lookup(
        non_leaders.filter(col("size") > 2),
        leader_edges.withColumn("led", lit(True)),
        ["member", "leader"],
    )
    tile_input = candidates.select(
        col("bucket").alias("group"), "member", isnull("led").alias("probe")
    )
    tiles = join_lookup(
        store(assign_tiles(tile_input, tile_members, tile_members)).rows,
        texts,
        ["member"],
    )
    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return leader_edges.toDF("a", "b").union(
        store(sorted_tiles.mapInArrow(match_tiles, "a bigint, b bigint")).rows
    )


def _filter_similar_pairs(pairs: pa.RecordBatch, banding: LshBanding) -> pa.RecordBatch:
    num_pairs = len(pairs)
    text_idx, shingles = banding.shingle_sets(
        pa.concat_arrays([pairs["text"], pairs["leader_text"]])
    )
    left_sizes, right_sizes = np.bincount(text_idx, minlength=2 * num_pairs).reshape(
        2, num_pairs
    )
    union_sizes = np.bincount(
        distinct_pairs(text_idx % num_pairs, shingles)[0], minlength=num_pairs
    )
    return pairs.select(["member", "leader"]).filter(
        pa.array(
            banding.similar(
                left_sizes + right_sizes - union_sizes, left_sizes, right_sizes
            )
        )
    )


def _tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    is_tile_start = run_start_mask(rows["group"].to_numpy()) | run_start_mask(
        rows["tile"].to_numpy()
    )
    return np.append(np.flatnonzero(is_tile_start), len(rows))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``BATCH_BYTES`` of text without splitting a tile."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = _tile_offsets(rows)[:-1]
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), starts)
        yield from (
            rows[starts[chunk.start] : starts[chunk.stop]]
            for chunk in chunk_by_size(sizes[:-1], BATCH_BYTES)
        )
        remainder = rows[starts[-1] :]
    if remainder is not None:
        yield remainder


def _build_spanning_forest(rows: pa.RecordBatch, banding: LshBanding) -> pa.RecordBatch:
    """Return a spanning forest of the similar probe-partner pairs within each tile."""
    text_idx, shingles = banding.shingle_sets(rows["text"])
    members, nodes = np.unique(rows["member"].to_numpy(), return_inverse=True)
    is_probe = rows["probe"].to_numpy(zero_copy_only=False)
    sizes = np.bincount(text_idx, minlength=len(rows))
    roots = np.arange(len(members))
    offsets = _tile_offsets(rows)
    for start, end in zip(offsets[:-1], offsets[1:]):
        tile_slice = slice(*np.searchsorted(text_idx, [start, end]))
        probes = np.flatnonzero(is_probe[start:end])
        partners = np.flatnonzero(~is_probe[start:end])
        intersection_sizes = _count_shared_shingles(
            text_idx[tile_slice] - start, shingles[tile_slice], probes, partners
        )
        is_similar = banding.similar(
            intersection_sizes, sizes[start + probes, None], sizes[start + partners]
        )
        left = nodes[start + probes]
        right = nodes[start + partners]
        for chunk in chunk_by_size(is_similar.sum(axis=1), 1 << 16):
            probe_idx, partner_idx = np.nonzero(
                is_similar[chunk] & (roots[left[chunk], None] != roots[right])
            )
            union_sets(roots, left[chunk][probe_idx], right[partner_idx])
    has_parent = roots != np.arange(len(members))
    return pa.record_batch({"a": members[has_parent], "b": members[roots[has_parent]]})


def _count_shared_shingles(
    text_idx: np.ndarray, shingles: np.ndarray, probes: np.ndarray, partners: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each probe-partner pair by multiplying incidence matrices."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    text_idx = text_idx[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(probes), len(partners)), np.float32)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, is_shared.sum() - start)
        in_batch = (start <= columns) & (columns < start + width)
        incidence = np.zeros((len(probes) + len(partners), width), np.float32)
        incidence[text_idx[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence[probes] @ incidence[partners].T
    return intersection_sizes
