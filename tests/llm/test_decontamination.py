import random
import re
from collections import Counter, defaultdict

import pytest

from cuadre.llm.decontamination import drop_contaminated
from cuadre.llm.phrase_index import PhraseIndex
from cuadre.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    digest,
    documents,
    ascii_lower,
    ngrams,
    with_conflicting_columns,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_overlap_matches_brute_force_ngram_scan(strained, corpus_dir, sample_rows):
    rows = sample_rows["documents"] + EDGE_CASE_ROWS
    edge_case_items = [
        (100, None),
        (101, "?!"),
        (102, "ECHO, echo"),
        (99, "echo"),
        (99, "echo"),
        (None, "no id"),
        (7, "one"),
    ]
    items = sample_rows["benchmark"] + edge_case_items
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            ngrams(terms(text), min(10, len(terms(text)))) if terms(text) else []
        ):
            item_ids_by_ngram[ngram].add(item_id)

    expected = Counter()
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = terms(text)
        matches = [
            (start, ngram)
            for n in widths
            for start, ngram in enumerate(ngrams(words, n))
            if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        matched_ids = sorted(
            {
                str(item)
                for _, ngram in matches
                for item in item_ids_by_ngram[ngram] - {None}
            }
        )
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest(matched_ids),
            bool(matched_positions),
        ] += 1
    assert (
        row_multiset(
            benchmark_overlap(strained, corpus_dir(documents=rows, benchmark=items)),
            "*",
        )
        == expected
    )


def reference_spans(words, phrase, slop):
    spans = []
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining_positions = iter(
            range(start, min(len(words), start + len(phrase) + slop))
        )
        positions = [
            next((pos for pos in remaining_positions if words[pos] == term), None)
            for term in phrase
        ]
        if None in positions:
            continue
        if spans and start < spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], positions[-1] + 1))
        else:
            spans.append((start, positions[-1] + 1))
    return spans


@pytest.mark.parametrize("slop", [0, 2])
def test_search_across_segments_and_blocks_matches_reference(spark, slop):
    rng = random.Random(slop)
    texts = {
        doc_id: rng.choices("aaaabbcdef", k=rng.randrange(30)) for doc_id in range(80)
    }
    phrases = [(str(i), rng.choices("abcdefg", k=rng.randint(1, 5))) for i in range(60)]
    index = PhraseIndex.build(
        documents(
            spark, ((doc_id, " ".join(words)) for doc_id, words in texts.items())
        ),
        200,
    )
    matches_df = index.search(
        spark.createDataFrame(phrases, "phrase_id string, words array<string>"),
        slop,
        1000,
    )
    assert row_multiset(matches_df, "doc_id", "phrase_id", "start", "end") == Counter(
        (doc_id, phrase_id, *span)
        for doc_id, words in texts.items()
        for phrase_id, phrase in phrases
        for span in reference_spans(words, phrase, slop)
    )


def test_drops_only_contaminated_rows(spark):
    clean = [
        (1, "what is the capital"),
        (2, "of Chile"),
        (3, None),
        (3, None),
        (None, "harmless"),
    ]
    contaminated = [
        (1, "So: WHAT is the capital of chile"),
        (None, "what-is-the-capital-of-Chile"),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    filtered_df = drop_contaminated(
        docs,
        spark.createDataFrame(
            [(1, "What is the capital of Chile?")], ["item_id", "text"]
        ),
    )
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(clean)
