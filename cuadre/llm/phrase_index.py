"""A positional inverted index with exact phrase and proximity search.

The index is partitioned by document: each *segment* of a few megabytes of text has its own posting list per term. This
bounds posting list size regardless of term frequency, avoids a shuffle at build time, and lets segments be searched
independently.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from cuadre.llm.arrays import (
    sizes_to_offsets,
    chunk_by_size,
    distinct_pairs,
    expand_ranges,
    build_list_array,
    unpack_list_array,
)
from cuadre.llm.corpus import (
    Columns,
    select_keyed_texts,
    map_batches,
    apply_text_udf,
    store,
)
from cuadre.llm.words import Words

# Split words on every non-alphanumeric ASCII character.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SEGMENT_BYTES = 6 << 20
BLOCK_BYTES = 32 << 20

_INDEX_SCHEMA = """
    segment bigint, term string, positions array<int>, ordinal int, doc_id bigint, text_hash bigint, n_words bigint"""
_MATCH_SCHEMA = "segment bigint, ordinal int, doc_id bigint, phrase_id string, start bigint, end bigint"
_CANDIDATES_PER_BATCH = 1 << 20


def tokenize_for_index() -> Column:
    """Split ``text`` into words the same way the index does, lowercasing A-Z."""

    def tokenize(texts: pa.Array) -> Columns:
        words = _split(texts)
        return {
            "words": build_list_array(words.bounds, words.strings.cast(pa.string()))
        }

    return apply_text_udf(tokenize, "words array<string>")["words"]


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index backed by a DataFrame.

    ``entries`` has one row per segment and ``term`` with its ``positions``, plus one row per document with a null term.
    Positions are word offsets from the start of the segment. To reuse an index across applications, write ``entries``
    to a table and later wrap that table in this class.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of every row and write the index to shared storage. A text never spans segments."""
        task_segment_count = 0

        def index_batch(batch: pa.RecordBatch) -> Columns:
            nonlocal task_segment_count
            task_segment_count += 1
            return _build_inverted_index(
                batch,
                segment=TaskContext.get().partitionId() << 32 | task_segment_count,
            )

        return cls(
            store(
                map_batches(
                    select_keyed_texts(docs), index_batch, _INDEX_SCHEMA, segment_bytes
                )
            ).rows
        )

    @property
    def documents(self) -> DataFrame:
        """Document metadata, with one row per input row, keyed by ``(segment, ordinal)``."""
        return self.entries.filter(isnull("term")).drop("term", "positions")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Find ``phrases`` ``(phrase_id, words)`` and return ``(segment, ordinal, doc_id, phrase_id, start, end)``.

        A match contains the phrase's words in order, with at most ``slop`` intervening words in total. ``start`` and
        ``end`` (exclusive) are word offsets in the document. Overlapping matches of a phrase are merged into one span,
        and those of phrases sharing an id may be merged too. Empty phrases match nothing.

        The total size of the phrases is computed first. They are then broadcast in blocks of about ``block_bytes``,
        with one index scan per block.
        """
        queries = (
            phrases.filter(size("words") > 0)
            .select(col("phrase_id").cast("string"), "words")
            .distinct()
        )
        queries = store(
            queries,
            size=F.sum(
                octet_length(concat_ws("", "phrase_id", "words")) + 8 * size("words")
            ),
        )
        num_blocks = math.ceil((queries.metrics["size"] or 1) / block_bytes)
        block_id = pmod(xxhash64("phrase_id", "words"), lit(num_blocks))
        matches = [
            self._search_block(queries.rows.filter(block_id == i), slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _search_block(self, block: DataFrame, slop: int) -> DataFrame:
        phrases = _Phrases(block.toArrow())

        def match_segment(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, phrases, slop)

        terms = block.select(explode("words").alias("term")).distinct()
        postings = self.entries.join(broadcast(terms), "term", "semi")
        search_entries = postings.unionByName(
            self.documents, allowMissingColumns=True
        ).drop("text_hash")
        return store(
            search_entries.groupBy("segment").applyInArrow(match_segment, _MATCH_SCHEMA)
        ).rows


def _split(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), SEPARATORS)


def _build_inverted_index(batch: pa.RecordBatch, segment: int) -> Columns:
    words = _split(batch["text"])
    _, positions = distinct_pairs(words.codes, np.arange(len(words)))
    posting_lists = build_list_array(
        sizes_to_offsets(np.bincount(words.codes)), positions.astype(np.int32)
    )
    documents = {
        "ordinal": np.arange(len(batch), dtype=np.int32),
        "n_words": words.counts,
    }
    tables = [
        pa.table({"term": words.vocabulary, "positions": posting_lists}),
        pa.table(
            documents | {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
        ),
    ]
    entries = pa.concat_tables(tables, promote_options="default")
    columns = {name: entries[name].combine_chunks() for name in entries.column_names}
    return columns | {"segment": np.full(len(entries), segment)}


class _Phrases:
    """A dictionary-encoded block of phrases.

    Phrase ``p`` has the terms ``codes[bounds[p]:bounds[p + 1]]`` and the id ``ids[labels[p]]``.
    """

    def __init__(self, rows: pa.Table):
        self.bounds, words = unpack_list_array(rows["words"])
        words = words.dictionary_encode()
        ids = rows["phrase_id"].combine_chunks().dictionary_encode("encode")
        self.terms = words.dictionary
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.ids = ids.dictionary
        self.labels = ids.indices.to_numpy().astype(np.int64)
        self.sizes = np.diff(self.bounds)


class _Postings:
    """One segment's posting lists for a block's terms, packed into a sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        codes = pc.index_in(rows["term"], terms).to_numpy().astype(np.int64)
        offsets, positions = unpack_list_array(
            rows["positions"].take(np.argsort(codes))
        )
        packed = (
            np.repeat(np.sort(codes) << 32, np.diff(offsets)) | positions.to_numpy()
        )
        self.packed = np.append(packed, len(terms) << 32)
        self.bounds = np.searchsorted(self.packed, np.arange(len(terms) + 1) << 32)
        self.sizes = np.diff(self.bounds)

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to the next occurrence of its term.

        If there is no such occurrence, the result exceeds the length of any segment.
        """
        search_keys = terms << 32 | positions
        return self.packed[np.searchsorted(self.packed, search_keys)] - search_keys


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    documents = segment.filter(pc.is_null(segment["term"])).sort_by("ordinal")
    doc_offsets = sizes_to_offsets(documents["n_words"].to_numpy())
    postings = _Postings(segment.filter(pc.is_valid(segment["term"])), phrases.terms)

    min_term_freqs = np.minimum.reduceat(
        postings.sizes[phrases.codes], phrases.bounds[:-1]
    )
    candidates = np.flatnonzero(min_term_freqs)
    starts = ends = np.zeros(0, np.int64)
    for chunk in chunk_by_size(
        min_term_freqs[candidates] * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        matched, first, last = _intersect_postings(
            candidates[chunk], phrases, postings, slop
        )
        within_doc = last < doc_offsets[np.searchsorted(doc_offsets, first, "right")]
        labels = phrases.labels[matched[within_doc]] << 32
        starts, ends = _merge_overlapping_spans(
            np.append(starts, labels | first[within_doc]),
            np.append(ends, labels | last[within_doc] + 1),
        )

    ordinals = np.searchsorted(doc_offsets, starts & 0xFFFFFFFF, "right") - 1
    doc_keys = {
        name: documents[name].take(ordinals)
        for name in ("segment", "ordinal", "doc_id")
    }
    start, end = (
        (bound & 0xFFFFFFFF) - doc_offsets[ordinals] for bound in (starts, ends)
    )
    return pa.table(
        doc_keys
        | {"phrase_id": phrases.ids.take(starts >> 32), "start": start, "end": end}
    )


def _intersect_postings(
    candidates: np.ndarray, phrases: _Phrases, postings: _Postings, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index and the first and last word positions for each match of the ``candidates``.

    Possible starts come from the rarest term's posting list, shifted by that term's offset in the phrase. They are then
    filtered by the remaining terms in order of increasing frequency.
    """
    phrase_offsets = phrases.bounds[candidates]
    sizes = phrases.sizes[candidates]
    phrase_idx, term_idx = expand_ranges(phrase_offsets, sizes)
    by_frequency = term_idx[
        np.lexsort((postings.sizes[phrases.codes[term_idx]], phrase_idx))
    ]
    rarest_idx = sizes_to_offsets(sizes)[:-1]

    rarest_terms = phrases.codes[by_frequency[rarest_idx]]
    phrase_idx, posting_idx = expand_ranges(
        postings.bounds[rarest_terms], postings.sizes[rarest_terms]
    )
    max_starts = (postings.packed[posting_idx] & 0xFFFFFFFF) - (
        by_frequency[rarest_idx] - phrase_offsets
    )[phrase_idx]
    phrase_idx = np.repeat(phrase_idx, slop + 1)
    starts = (max_starts[:, None] - np.arange(slop + 1)).reshape(-1)
    phrase_idx, starts = distinct_pairs(phrase_idx[starts >= 0], starts[starts >= 0])

    for rank in range(1, sizes.max()):
        term_idx = by_frequency[
            rarest_idx[phrase_idx] + np.minimum(rank, sizes[phrase_idx] - 1)
        ]
        within_slop = (
            postings.distance(
                phrases.codes[term_idx], starts + term_idx - phrase_offsets[phrase_idx]
            )
            <= slop
        )
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]

    gaps = np.zeros_like(starts)
    for offset in range(sizes.max() if slop else 0):
        offsets = np.minimum(offset, sizes[phrase_idx] - 1)
        gaps = gaps + postings.distance(
            phrases.codes[phrase_offsets[phrase_idx] + offsets], starts + offsets + gaps
        )
        in_order = gaps <= (slop if offset else 0)
        phrase_idx = phrase_idx[in_order]
        starts = starts[in_order]
        gaps = gaps[in_order]
    return candidates[phrase_idx], starts, starts + sizes[phrase_idx] - 1 + gaps


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return the resulting starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]
