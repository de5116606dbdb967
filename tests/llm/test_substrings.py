import random
from collections import Counter
from itertools import combinations

from cuadre.llm.minhash import LshBanding, build_similarity_edges
from cuadre.llm.queries import repeated_passages
from cuadre.llm.substrings import MIN_WORDS, remove_repeated_passages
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


def replace_words(text, *positions):
    return " ".join(
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def jaccard(left, right):
    left, right = (set(ngrams(split_words(text), 5)) for text in (left, right))
    return len(left & right) / len(left | right)


def test_keeps_first_paragraph_of_each_near_duplicate_cluster(spark):
    paragraph = generate_text(1, 70)
    other = generate_text(2, 70)
    near_match = replace_words(paragraph, 35)
    transitive_match = replace_words(paragraph, 35, 50)
    dissimilar = replace_words(other, 20, 40)
    assert jaccard(paragraph, near_match) >= 0.8 and jaccard(
        near_match, transitive_match
    ) >= 0.8 > jaccard(paragraph, transitive_match)
    cases = [
        (1, f"título\n{paragraph}\n{other}", f"título\n{paragraph}\n{other}"),
        (2, f"título\n{near_match}\nfin", "título\n\nfin"),
        (3, transitive_match, ""),
        (3, transitive_match, ""),
        (3, dissimilar, dissimilar),
        (None, f"{other}\nx\n{paragraph}", "\nx\n"),
        (
            4,
            f"{generate_text(3, 50)}\n{generate_text(3, 50)}",
            f"{generate_text(3, 50)}\n",
        ),
        (5, generate_text(4, 60), generate_text(4, 60)),
        (5, generate_text(4, 60), generate_text(4, 60)),
        (6, None, None),
        (7, "", ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, (case[:2] for case in cases)), "removed", "spans"
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [
        *docs.columns,
        "has_repeats",
        "removed_chars",
        "kept_text",
    ]
    assert row_multiset(
        result, "doc_id", "text", "kept_text", "removed_chars"
    ) == Counter((*case, len(case[1] or "") - len(case[2] or "")) for case in cases)


def test_removes_long_repeated_passages_and_preserves_unique_documents(
    strained, corpus_dir, sample_rows
):
    shared_passage_rows = [
        (
            20_000 + n,
            f"{generate_text(n, 30 + n)} {generate_text(100 + n // 3, 50 + n // 3)} {generate_text(500 + n, 90)}",
        )
        for n in range(60)
    ]
    rows = sample_rows["documents"] + shared_passage_rows
    result = repeated_passages(
        strained, corpus_dir(documents=rows + EDGE_CASE_ROWS)
    ).collect()
    assert len(result) == len(rows + EDGE_CASE_ROWS)

    result_by_id = {row.doc_id: row for row in result}
    seen_passages = set()
    seen_shingles = set()
    for doc_id, text in sorted(rows):
        words, row = split_words(ascii_lower(text)), result_by_id[doc_id]
        passages = set(ngrams(words, MIN_WORDS))
        shingles = ngrams(words, 10)
        assert (
            not passages
            & seen_passages
            & set(ngrams(split_words(ascii_lower(row.kept_text)), MIN_WORDS))
        )
        if passages & seen_passages:
            assert len(words) - len(split_words(row.kept_text)) >= MIN_WORDS
        if len(set(shingles) - seen_shingles) == len(shingles):
            assert (row.removed, row.kept_text) == ([], text)
        seen_passages |= passages
        seen_shingles.update(shingles)
    assert [
        bool(result_by_id[doc_id].removed) for doc_id, _ in shared_passage_rows
    ] == [False, True, True] * 20
    assert (
        all(result_by_id[doc_id].has_repeats for doc_id, _ in shared_passage_rows)
        and not result_by_id[9006].has_repeats
    )


def test_removes_exactly_the_words_in_previously_seen_passages(strained):
    rng = random.Random(0)
    source = generate_text(0, 900).split()

    def wrap_lines(words):
        return "".join(
            word + ("\n" if pos % 17 == 0 else " ") for pos, word in enumerate(words)
        )

    def generate_overlapping_document(seed):
        words = []
        for part in range(rng.randint(1, 4)):
            start = rng.randrange(800)
            size = rng.choice([42, 49, 50, 51, 57, 58, 59, 100])
            words += (
                generate_text(10 * seed + part, rng.choice([0, 1, 20])).split()
                + source[start : start + size]
            )
        return words

    below_threshold = generate_text(-2, MIN_WORDS - 1).split()
    at_threshold = generate_text(-3, MIN_WORDS).split()
    corpus = [
        ["a", *below_threshold, "b"],
        ["c", *below_threshold, "d"],
        ["a", *at_threshold, "b"],
        ["c", *at_threshold, "d"],
        at_threshold,
    ]
    corpus += map(generate_overlapping_document, range(1, 40))
    docs = documents(strained, enumerate(map(wrap_lines, corpus)))
    result = remove_repeated_passages(docs).orderBy("doc_id").collect()
    seen_passages = set()
    for words, row in zip(corpus, result, strict=True):
        removed_positions = set()
        for start, passage in enumerate(ngrams(words, MIN_WORDS)):
            removed_positions.update(
                range(start, start + MIN_WORDS) if passage in seen_passages else ()
            )
            seen_passages.add(passage)
        assert split_words(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    assert [row.has_repeats for row in result[:5]] == [False, False, True, True, True]
    assert [split_words(row.kept_text) for row in result[3:5]] == [["c", "d"], []]


def test_large_bucket_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    base_texts = [generate_text(seed, 60) for seed in range(3)]
    texts = list(
        {
            replace_words(
                rng.choice(base_texts), *rng.sample(range(60), rng.randrange(4))
            )
            for _ in range(200)
        }
    )
    bucket = [(1, member, 0, len(texts)) for member in range(len(texts))]
    edges = build_similarity_edges(
        spark.createDataFrame(
            bucket, "bucket bigint, member bigint, leader bigint, size bigint"
        ),
        spark.createDataFrame(enumerate(texts), "member bigint, text string"),
        LshBanding(),
        tile_members=60,
    ).collect()
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    assert partition(range(len(texts)), edges) == partition(
        range(len(texts)), similar_pairs
    )
    assert len(edges) < 6 * len(texts)


def test_uses_fewest_bands_that_meet_target_recall():
    banding = LshBanding()
    assert (
        1 - (1 - 0.8**4) ** banding.bands
        >= 0.995
        > 1 - (1 - 0.8**4) ** (banding.bands - 1)
    )
