import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from cuadre.llm.queries import simhash_components
from cuadre.llm.simhash import drop_near_duplicates, build_near_duplicate_edges
from cuadre.llm.tiling import assign_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ascii_lower,
    ngrams,
    partition,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (ngrams(words, 4) or [words]) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(fingerprints, distance):
    return partition(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )


def test_components_match_brute_force(strained, corpus_dir, sample_rows):
    rows = sample_rows["documents"] + EDGE_CASE_ROWS
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for component in group_by_hamming_distance({value for _, value in fingerprints}, 4):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(component, min(doc_ids, default=None)))
    expected = Counter(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    )
    assert (
        row_multiset(simhash_components(strained, corpus_dir(documents=rows)), "*")
        == expected
    )


@pytest.mark.parametrize(("distance", "tile_residents"), [(4, 5), (3, 1000), (6, 50)])
def test_edges_preserve_components_at_threshold_and_in_dense_clusters(
    spark, distance, tile_residents
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    values = {
        flip_bits(centre, num_bits)
        for centre in centres
        for num_bits in (0, distance, distance + 1)
    }
    values |= {flip_bits(centres[0], rng.randint(1, distance + 2)) for _ in range(200)}
    fingerprints = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_near_duplicate_edges(
        df, len(fingerprints), distance, tile_residents
    ).collect()
    assert partition(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_skewed_group_splits_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(300).selectExpr(
        "CAST(id >= 290 AS bigint) AS group", "id AS member", "id < 100 AS probe"
    )
    members_by_tile = {}
    for row in assign_tiles(df, 10, 30).collect():
        members_by_tile.setdefault((row.group, row.tile), ([], []))[row.probe].append(
            row.member
        )
    pair_counts = Counter(
        pair
        for candidates, probes in members_by_tile.values()
        for pair in product(probes, candidates)
    )
    assert pair_counts == Counter(product(range(100), range(290)))
    assert (
        max(
            len(candidates) + len(probes)
            for candidates, probes in members_by_tile.values()
        )
        < 70
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, generate_text(2, 40)),
        (None, generate_text(3, 40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (7, ""), (7, None)]), "fingerprint", "first"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated.fillna("", "text"), "doc_id", "text") == Counter(
        [rows[1], rows[4], rows[5], (7, "")]
    )
