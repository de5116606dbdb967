"""Passage-level deduplication using MinHash LSH over paragraphs.

Identical paragraphs are deduplicated first. The distinct ones are banded, verified and clustered (see ``minhash``), and
only the first occurrence in each cluster is kept.

Paragraph matching alone would miss a passage embedded in otherwise dissimilar paragraphs, so texts are also split into
overlapping *excerpts*. Each n-gram of ``min_words`` words selects a slightly shorter *core* within itself, based only
on its content (mod-minimizers: Groot Koerkamp and Pibiri, 2024), and an excerpt spans all n-grams around one core. The
core is the excerpt's bucket key, so texts that share an n-gram always collide. Identical excerpts are clustered like
paragraphs. Only those that collide without being identical, at the boundaries of a passage, are compared n-gram by
n-gram.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    sort_array,
    substring,
    xxhash64,
    zip_with,
)

from cuadre.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    expand_ranges,
    build_list_array,
    unpack_list_array,
    run_start_mask,
)
from cuadre.llm.corpus import (
    Columns,
    select_keyed_texts,
    map_batches,
    row_key,
    store,
    text_hash,
    unique_column_name,
    sanitized_text,
)
from cuadre.llm.minhash import (
    MEMBERS_PER_TILE,
    LshBanding,
    find_bucket_collisions,
    build_similarity_edges,
)
from cuadre.llm.words import Words
from cuadre.operators.components import connected_components
from cuadre.operators.keyed import join_lookup, filter_by_keys, union_by_name

MIN_WORDS = 50
EXCERPT_STRIDE = 9

_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, length int, member bigint"
_UNIT_SCHEMA = f"{_SPAN_SCHEMA}, buckets array<bigint>, core bigint"
_SPAN_TEXT_SCHEMA = f"{_SPAN_SCHEMA}, is_excerpt boolean, text string"
_MIN_SEED_WORDS = 4


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    stride: int = EXCERPT_STRIDE,
    banding: LshBanding = LshBanding(),
    members_per_tile: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Add ``removed`` spans ``(start, end)`` in code points, ``removed_chars`` and the deduplicated ``kept_text``.

    Removes every line of at least ``min_words`` words that is connected to an earlier one through similar lines, and
    every n-gram of ``min_words`` words that occurred earlier, from its first word to its last. Shorter repeats are
    kept. Text is split on ASCII whitespace, with A-Z lowercased. Occurrences are ordered by ``doc_id`` (nulls last),
    then by text hash for rows that share an id, then by offset. If occurrences within a text overlap, at most two
    excerpts' worth of them is kept. ``has_repeats`` is also true for documents that keep the first occurrence.

    Rows with the same id and text count as one document and get the same result. Null and empty texts are unchanged.
    Existing columns with the same names as the output columns are overwritten.
    """
    if min_words - stride + 1 < max(
        banding.shingle_words, _MIN_SEED_WORDS + stride - 1
    ):
        raise ValueError("min_words is too small for this stride and shingle length")
    split_batch = partial(
        _split_into_units, min_words=min_words, stride=stride, banding=banding
    )
    units = _select_with_position(
        store(map_batches(select_keyed_texts(docs), split_batch, _UNIT_SCHEMA)).rows,
        "buckets",
        "core",
    )
    paragraphs = units.filter(isnull("core"))
    excerpts = _find_colliding_excerpts(units.filter(isnotnull("core")))

    distinct = _deduplicate_paragraphs(paragraphs)
    collisions = find_bucket_collisions(distinct)
    boundary_excerpts = (
        excerpts.filter("at_edge").groupBy("member").agg(F.min("place").alias("place"))
    )
    span_texts = _fetch_span_texts(
        docs,
        filter_by_keys(distinct.select("member", "place"), collisions.select("member")),
        boundary_excerpts,
    )

    paragraph_texts = (
        span_texts.filter("NOT is_excerpt").select("member", "text").distinct()
    )
    labels = connected_components(
        build_similarity_edges(collisions, paragraph_texts, banding, members_per_tile)
    ).toDF("member", "label")
    clusters = (
        distinct.filter(col("copies") > 1)
        .select("member")
        .join(labels, "member", "full")
    )
    clustered = join_lookup(
        paragraphs.select("member", "place"), clusters, ["member"], "inner"
    )
    ngrams = _select_with_position(
        map_batches(
            span_texts.filter("is_excerpt"),
            partial(_split_into_ngrams, min_words=min_words),
            _SPAN_SCHEMA,
        )
    )
    occurrences = union_by_name(
        [store(union_by_name([clustered, ngrams])).rows, excerpts]
    )
    return _remove_spans(
        docs,
        _find_repeated_spans(
            occurrences.select(coalesce("label", "member").alias("label"), "place")
        ),
    )


def _select_with_position(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``member``, ``extra_cols`` and a ``place`` struct that sorts spans by position in the corpus."""
    position = F.struct(
        isnull("doc_id").alias("nameless"),
        row_key(col("text_hash")).alias("key"),
        "start",
        "length",
    )
    return spans.select("member", *extra_cols, position.alias("place"))


def _deduplicate_paragraphs(paragraphs: DataFrame) -> DataFrame:
    aggregations = (
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
        F.min("place").alias("place"),
    )
    return store(paragraphs.groupBy("member").agg(*aggregations)).rows


def _find_colliding_excerpts(excerpts: DataFrame) -> DataFrame:
    """Return ``(member, place, at_edge)`` for excerpts that share a core; ``at_edge`` is true if any of them differ."""
    cores = excerpts.groupBy("core").agg(
        count("*").alias("n"), (F.min("member") < F.max("member")).alias("at_edge")
    )
    shared_cores = store(cores.filter(col("n") > 1).drop("n")).rows
    return store(
        join_lookup(excerpts.drop("buckets"), shared_cores, ["core"], "inner").drop(
            "core"
        )
    ).rows


def _fetch_span_texts(
    docs: DataFrame, paragraphs: DataFrame, excerpts: DataFrame
) -> DataFrame:
    """Fetch ``_SPAN_TEXT_SCHEMA`` rows for paragraphs and excerpts ``(member, place)`` in one pass over ``docs``."""
    spans = union_by_name(
        [
            paragraphs.withColumn("is_excerpt", lit(False)),
            excerpts.withColumn("is_excerpt", lit(True)),
        ]
    )
    span_list = collect_list(
        F.struct("place.start", "place.length", "member", "is_excerpt")
    ).alias("parts")
    spans = store(spans.groupBy("place.key").agg(span_list)).rows
    sources = docs.select(
        row_key(text_hash()).alias("key"), sanitized_text().alias("text")
    ).join(spans, "key")
    return store(map_batches(sources, _extract_span_texts, _SPAN_TEXT_SCHEMA)).rows


def _find_repeated_spans(occurrences: DataFrame) -> DataFrame:
    """Return the ``key`` and ``spans`` to remove for each document with a ``label`` found at multiple positions."""
    is_repeated = (F.min(xxhash64("place")) < F.max(xxhash64("place"))).alias(
        "in_several"
    )
    clusters = occurrences.groupBy("label").agg(
        F.min("place").alias("first"), is_repeated
    )
    first_occurrences = store(clusters.filter("in_several").drop("in_several")).rows
    duplicate_spans = _merge_duplicate_spans(
        join_lookup(occurrences, first_occurrences, ["label"], "inner")
    )
    spans = (
        first_occurrences.select("first.key")
        .distinct()
        .join(duplicate_spans, "key", "full")
    )
    return store(spans.withColumn("spans", coalesce("spans", array()))).rows


def _merge_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Merge the occurrences that follow their cluster's ``first`` into disjoint ``spans`` per document ``key``."""
    after_first = col("place.start") >= col("first.start") + col("first.length")
    duplicates = (
        occurrences.filter((col("place.key") != col("first.key")) | after_first)
        .select("place.*")
        .distinct()
    )

    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("end", col("start") + col("length"))
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("key", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("bounds")).alias("spans"))
    )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    key = unique_column_name(docs)
    spans_col = f"{key}spans"
    joined = docs.withColumn(key, row_key(text_hash())).join(
        spans.toDF(key, spans_col), key, "left"
    )
    starts = array_prepend(col(spans_col)["end"], 0)
    ends = array_append(col(spans_col)["start"], (1 << 31) - 1)
    kept_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(sanitized_text(), start + 1, end - start),
    )
    removed = coalesce(spans_col, array())
    output_cols = {
        "has_repeats": isnotnull(spans_col),
        "removed": removed,
        "removed_chars": aggregate(
            removed,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "kept_text": coalesce(array_join(kept_segments, ""), "text"),
    }
    return joined.withColumns(output_cols).drop(key, spans_col)


def _split_into_units(
    batch: pa.RecordBatch, min_words: int, stride: int, banding: LshBanding
) -> Columns:
    """Return paragraphs of at least ``min_words`` words with their LSH buckets, then excerpts with their cores."""
    words = Words(pc.ascii_lower(batch["text"]))
    hasher = RollingHash(words.hashes())

    line_starts = np.flatnonzero(run_start_mask(words.lines()))
    word_counts = np.diff(line_starts, append=len(words))
    line_starts = line_starts[word_counts >= min_words]
    word_counts = word_counts[word_counts >= min_words]
    shingle_counts = word_counts - banding.shingle_words + 1
    shingles = hasher.windows(
        expand_ranges(line_starts, shingle_counts)[1], banding.shingle_words
    )
    buckets = banding.buckets(shingles, sizes_to_offsets(shingle_counts)[:-1])

    core_starts = _core_starts(words, hasher, min_words, stride)
    excerpt_starts = np.maximum(
        core_starts - stride + 1, words.bounds[words.owners[core_starts]]
    )
    excerpt_ends = np.minimum(
        core_starts + min_words, words.bounds[words.owners[core_starts] + 1]
    )
    first_words = np.append(line_starts, excerpt_starts)
    word_counts = np.append(word_counts, excerpt_ends - excerpt_starts)
    core_hashes = pa.array(
        hasher.windows(core_starts, min_words - stride + 1).view(np.int64)
    )
    return _build_span_columns(batch, words, first_words, word_counts) | {
        # Add 1 to excerpt hashes so an excerpt is never clustered with a paragraph that has the same words.
        "member": hasher.windows(first_words, word_counts).view(np.int64)
        + (np.arange(len(first_words)) >= len(line_starts)),
        "buckets": build_list_array(
            np.minimum(np.arange(len(first_words) + 1), len(line_starts))
            * banding.bands,
            buckets.reshape(-1),
        ),
        "core": pa.concat_arrays([pa.nulls(len(line_starts), pa.int64()), core_hashes]),
    }


def _split_into_ngrams(excerpts: pa.RecordBatch, min_words: int) -> Columns:
    """Split excerpts into n-grams of ``min_words`` words, with document offsets and the same hashing as excerpts."""
    words = Words(pc.ascii_lower(excerpts["text"]))
    first_words = words.window_starts(min_words)
    ngrams = _build_span_columns(excerpts, words, first_words, min_words)
    return ngrams | {
        "start": ngrams["start"]
        + excerpts["start"].to_numpy()[words.owners[first_words]],
        "member": RollingHash(words.hashes())
        .windows(first_words, min_words)
        .view(np.int64)
        + 1,
    }


def _build_span_columns(
    batch: pa.RecordBatch,
    words: Words,
    first_words: np.ndarray,
    word_counts: np.ndarray | int,
) -> dict:
    """Return document keys and code point ranges for spans of ``word_counts`` words starting at ``first_words``."""
    row_idx = words.owners[first_words]
    starts = words.starts[first_words]
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "text_hash": batch["text_hash"].take(row_idx),
        "start": words.characters(words.text_bounds[row_idx], starts),
        "length": words.characters(starts, words.ends[first_words + word_counts - 1]),
    }


def _core_starts(
    words: Words, hasher: RollingHash, ngram_words: int, stride: int
) -> np.ndarray:
    """Return the word indices at which cores start, using mod-minimizer sampling.

    Each n-gram selects one of its first ``stride`` words from the position of its minimum-hash seed. Adjacent n-grams
    usually share that seed and select the same word, so cores are about ``stride`` words apart.
    """
    seed_words = _MIN_SEED_WORDS + (ngram_words - stride + 1 - _MIN_SEED_WORDS) % stride
    seed_starts = np.arange(max(len(words) - seed_words + 1, 0))
    minimizers = (hasher.windows(seed_starts, seed_words) >> 33 << 32).view(
        np.int64
    ) | seed_starts
    window_size = 1
    num_seeds = ngram_words - seed_words + 1
    while window_size < num_seeds:
        step = min(window_size, num_seeds - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step
    ngram_starts = words.window_starts(ngram_words)
    is_core_start = np.zeros(len(words), bool)
    is_core_start[
        ngram_starts + ((minimizers[ngram_starts] & 0xFFFFFFFF) - ngram_starts) % stride
    ] = True
    return np.flatnonzero(is_core_start)


def _extract_span_texts(sources: pa.RecordBatch) -> Columns:
    offsets, spans = unpack_list_array(sources["parts"])
    row_idx = np.repeat(np.arange(len(sources)), np.diff(offsets))
    texts = sources["text"].to_pylist()
    starts = spans.field("start").to_pylist()
    lengths = spans.field("length")
    span_texts = [
        texts[row][start : start + length]
        for row, start, length in zip(row_idx, starts, lengths.to_pylist())
    ]
    keys = sources["key"].take(row_idx)
    return {
        name: struct.field(name)
        for struct in (keys, spans)
        for name in struct.type.names
    } | {"text": span_texts}
