"""Secret detection and redaction tests. Every password and key in this file is fake."""

import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.credentials import fit_guess_model, find_secrets, redact_secrets
from cuadre.llm.guessing import GuessModel
from cuadre.llm.queries import secret_findings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    digest,
    documents,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

EDGE_CASE_TEXTS = [
    "😀é PassWord = 'abcdefgh' token=short apikey:1234567",
    "token=secret=abcdefgh token=a secret: 12345678 toKen=abcdefghi",
    f"AKIA{'A' * 11} AKIA{'B' * 12} AKIAAKIA{'C' * 8}",
    f"{'a' * 31} {'0f' * 16} api_key\"  :  \"{'1e' * 20}\"",
    f"secret={'Zq3' * 4000}{'Xy7/' * 3000}",
]


def fixed_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_fixed_patterns_match_reference_regex_scan(spark, corpus_dir, sample_rows):
    rows = (
        sample_rows["documents"]
        + EDGE_CASE_ROWS
        + list(enumerate(EDGE_CASE_TEXTS, 9100))
    )
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        spans = fixed_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind, *_ in RULES)
        expected[doc_id, *counts, digest(spans), *spans] += 1
    for row in secret_findings(spark, corpus_dir(documents=rows)).collect():
        actual[*row[:5], *re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)] += 1
    assert actual == expected


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, corpus_dir):
    rows = [(1, "😀 Token = 'abcdefgh'"), (2, f"{'0f' * 16}api_key={'1e' * 16}")]
    spans_by_doc = {1: ["assign:2:19"], 2: ["hex:0:33", "assign:32:72", "hex:40:72"]}
    actual = row_multiset(
        secret_findings(spark, corpus_dir(documents=rows)),
        "doc_id",
        "spans",
        "base_sha256",
    )
    assert actual == Counter(
        (doc_id, ",".join(spans), digest(spans))
        for doc_id, spans in spans_by_doc.items()
    )
    redacted = row_multiset(redact_secrets(documents(spark, rows), GuessModel()), "*")
    assert redacted == Counter(
        [(1, "😀 Token = '[REDACTED]'"), (2, "[REDACTED]pi_key=[REDACTED]")]
    )


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("P@ssw0rd", [("P@ssw0rd", "word")]),
        ("Dragon25/12/1999", [("Dragon", "word"), ("25/12/1999", "date")]),
        ("xk7xk7xk7zxcvbnm", [("xk7xk7xk7", "repeat"), ("zxcvbnm", "walk")]),
        ("monkeyJ8#q", [("monkey", "word"), ("J8#q", "brute_force")]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, parts):
    assert [
        (value[part.start : part.end], part.pattern)
        for part in GuessModel().segment(value)
    ] == parts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["pass", "word", "1990", "asdf", "aa", "Q", "7", "é"]),
        max_size=5,
    ).map("".join)
)
def test_segmentation_has_minimum_cost(value):
    model = GuessModel()
    candidates = list(model.candidates(value))

    @cache
    def min_cost_from(start):
        return min(
            (
                part.cost + min_cost_from(part.end)
                for part in candidates
                if part.start == start
            ),
            default=0,
        )

    assert model.cost(value) == pytest.approx(min_cost_from(0))


def test_guess_model_flags_only_hard_to_guess_values(spark):
    secrets_by_text = {
        "pwd: T7#qv!9Lw.": ["T7#qv!9Lw"],
        "db://ana:k2$Vb8qz1x@host/x": ["k2$Vb8qz1x"],
        "my password is Hq7!zzPw2k, run --passwd 9fJ3#kdl1Q": [
            "Hq7!zzPw2k",
            "9fJ3#kdl1Q",
        ],
        "Authorization: Bearer aB3dE9fGh1Jk7": ["aB3dE9fGh1Jk7"],
        'passphrase = "vex quiz 4 jumbo"': ["vex quiz 4 jumbo"],
        "pwd=changeme pwd=qwertyuiop1234 pwd=************ pwd=${DATABASE_PWD} the password is unavailable": [],
        "pwd=murciélagocordillera, murciélago cordillera murciélago cordillera": [],
    }
    docs = with_conflicting_columns(
        documents(spark, enumerate(secrets_by_text)), "secrets"
    )
    result = find_secrets(docs, fit_guess_model(docs)).collect()
    assert {
        row.text: [row.text[span.start : span.end] for span in row.secrets]
        for row in result
    } == secrets_by_text


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f"é token=x{'ab' * 20}, and AKIA{'Q' * 16}"),
        (2, None),
        (3, "nothing here"),
        (4, "0f" * 16),
    ]
    redacted = redact_secrets(documents(spark, rows), GuessModel())
    expected = [
        (1, "é token=[REDACTED], and [REDACTED]"),
        rows[1],
        rows[2],
        (4, "[REDACTED]"),
    ]
    assert row_multiset(redacted, "*") == Counter(expected)
    assert row_multiset(redact_secrets(redacted, GuessModel()), "*") == Counter(
        expected
    )
