from collections import Counter

from cuadre.llm.queries import repetition_verdicts
from cuadre.llm.repetition import repetition_coverage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ngrams,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def repeated_words(words, width):
    counts = Counter(windows := ngrams(words, width))
    positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(width)
    }
    return [words[pos] for pos in positions]


def count_repeated_ngram_chars(words, width):
    first_seen = {}
    repeat_starts = [
        start
        for start, window in enumerate(ngrams(words, width))
        if first_seen.setdefault(window, start) < start
    ]
    return sum(
        len(words[pos])
        for pos in {
            start + offset for start in repeat_starts for offset in range(width)
        }
    )


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_word_count = len(repeated_words(words, 3))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
        *(count_repeated_ngram_chars(words, width) for width in (5, 10)),
    )


def test_metrics_match_reference_implementation(spark, corpus_dir, sample_rows):
    rows = (
        sample_rows["documents"]
        + EDGE_CASE_ROWS
        + [(9100, "a b\n \na b\n \na b \na b")]
    )
    result = repetition_verdicts(spark, corpus_dir(documents=rows))
    actual = row_multiset(
        result, *result.columns[:7], "dup_5gram_chars", "dup_10gram_chars"
    )
    assert actual == Counter(reference_metrics(*row) for row in rows)


def test_failed_rules_list_exceeded_thresholds(spark):
    def make_numbered_words(start, size):
        return " ".join(f"w{number:03}" for number in range(start, start + size))

    rows = [
        (1, make_numbered_words(0, 50)),
        (2, make_numbered_words(0, 49)),
        (3, f"{make_numbered_words(0, 90)} {make_numbered_words(0, 10)}"),
        (4, f"{make_numbered_words(0, 89)} {make_numbered_words(0, 10)}"),
        (
            5,
            "\n".join(
                [
                    generate_text(1, 200),
                    "menu",
                    generate_text(2, 200),
                    "menu",
                    generate_text(3, 200),
                    "menu",
                ]
            ),
        ),
        (6, None),
    ]
    result = repetition_coverage(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert {row.doc_id: (row.kept, row.failed_rules) for row in result} == {
        1: (True, []),
        2: (False, []),
        3: (True, []),
        4: (False, ["dup_10gram_chars"]),
        5: (False, ["n_dup_lines"]),
        6: (False, []),
    }


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    row = repetition_coverage(
        spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text")
    ).first()
    assert (row.n_words, row.word_chars) == (2, 3)
