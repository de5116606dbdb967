"""Secret detection and redaction, using fixed patterns and hard-to-guess values in credential contexts.

Patterns alone cannot distinguish ``pwd: changeme`` from ``pwd: T7#qv!9Lw``, so every value in a credential context is
scored by the ``guessing`` module and reported if an attacker would need many guesses to find it.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from cuadre.llm.corpus import Columns, annotate, apply_text_udf, store
from cuadre.llm.guessing import MAX_WORD_LENGTH, GuessModel
from cuadre.llm.vocabulary import filter_most_frequent, word_counts

MIN_LOG10_GUESSES = 8.0
DICTIONARY_WORDS = 30_000
REDACTION = "[REDACTED]"

# (kind, regex whose last group captures the secret value, minimum value length)
FIXED_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)

# Where credentials appear: a quoted or unquoted setting, a sentence, a command-line option, a URL and an HTTP header.
_NAME = r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key)"
CREDENTIAL_CONTEXTS = (
    rf"""{_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.]))""",
    r"""(?i:\bpass(?:word|phrase|code) +(?:is|was)):? +["']?([^\s"']*[^\s"',;.A-Za-z](?:[^\s"']*[^\s"',;.])?)""",
    rf"""--{_NAME} +["']?([^\s"'-][^\s"']*)""",
    r"""://[^\s/:@]+:([^\s/@]+)@""",
    r"""(?i:\bauthorization)["']?: *["']?(?i:bearer|basic) +([A-Za-z0-9+/_.~=-]+)""",
)

KINDS = (*(kind for kind, _, _ in FIXED_PATTERNS), "password")

_FIXED_REGEXES = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in FIXED_PATTERNS
]
_CONTEXT_REGEXES = [re.compile(pattern, re.ASCII) for pattern in CREDENTIAL_CONTEXTS]
_PLACEHOLDER_REGEX = re.compile(r"\$\{.*\}|\$[A-Z_]+|\{\{.*\}\}|<.*>|\[.*\]|%\(.*\)s")
_SECRETS_SCHEMA = """secrets array<struct<
    kind: string, start: int, end: int, log10_guesses: double, patterns: string, value_start: int>>"""


class Secret(NamedTuple):
    """A detected secret: its span (in code points, end exclusive) and the guess estimate and patterns for its value.

    The value spans ``value_start`` to ``end``. ``start`` is earlier only for assignments, which include the key name.
    """

    kind: str
    start: int
    end: int
    log10_guesses: float
    patterns: str
    value_start: int


def fit_guess_model(
    docs: DataFrame, dictionary_words: int = DICTIONARY_WORDS
) -> GuessModel:
    """Build a ``GuessModel`` whose dictionary includes the most frequent words in ``docs``, in any language."""
    separators = bytes(byte for byte in range(128) if not chr(byte).isalpha())
    counts = word_counts(docs, separators).filter(
        length("word").between(3, MAX_WORD_LENGTH) & (col("count") > 1)
    )
    top_words = filter_most_frequent(store(counts).rows, dictionary_words).toArrow()
    return GuessModel(
        top_words.sort_by([("count", "descending"), ("word", "ascending")])[
            "word"
        ].to_pylist()
    )


def find_secrets(
    docs: DataFrame, model: GuessModel, min_log10_guesses: float = MIN_LOG10_GUESSES
) -> DataFrame:
    """Add a ``secrets`` column to ``docs``: a list of ``Secret`` sorted by start, then ``KINDS`` order, then end.

    Each of the ``FIXED_PATTERNS`` reports its leftmost non-overlapping matches whose value meets the minimum length,
    regardless of strength; the span covers the whole match, including the key name. A value in one of the
    ``CREDENTIAL_CONTEXTS`` is reported as a ``password`` if it scores at least ``min_log10_guesses``, is not a template
    placeholder and has not already been reported.

    Null and empty texts have no secrets. Each row is scanned independently and in full, so duplicate rows get the same
    result. Any existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return {"secrets": _scan_for_secrets(texts, model, min_log10_guesses)}

    return annotate(docs, scan_batch, _SECRETS_SCHEMA)


def redact_secrets(
    docs: DataFrame, model: GuessModel, min_log10_guesses: float = MIN_LOG10_GUESSES
) -> DataFrame:
    """Replace secret values in ``text`` with ``REDACTION``, merging overlapping spans. Null texts stay null."""

    def redact_batch(texts: pa.Array) -> Columns:
        findings = _scan_for_secrets(texts, model, min_log10_guesses)
        return {
            "text": [
                _redact_text(text.as_py(), secrets) if secrets else None
                for text, secrets in zip(texts, findings)
            ]
        }

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "text string")["text"], "text")
    )


def _scan_for_secrets(
    texts: pa.Array, model: GuessModel, min_log10_guesses: float
) -> list[list[Secret]]:
    def score_secret(kind: str, value: str, start: int, end: int) -> Secret:
        segments = model.segment(value)
        cost = sum(segment.cost for segment in segments)
        patterns = "+".join(segment.pattern for segment in segments)
        return Secret(kind, start, end, cost, patterns, end - len(value))

    findings = [[] for _ in range(len(texts))]
    reported = set()
    for kind, pattern, min_length in _FIXED_REGEXES:
        for row, start, value, span in _iter_matches(texts, pattern):
            if len(value) >= min_length:
                findings[row].append(score_secret(kind, value, start, span[1]))
                reported.add((row, span))
    for pattern in _CONTEXT_REGEXES:
        for row, _, value, span in _iter_matches(texts, pattern):
            if (row, span) in reported or _PLACEHOLDER_REGEX.fullmatch(value):
                continue
            if (
                secret := score_secret("password", value, *span)
            ).log10_guesses >= min_log10_guesses:
                findings[row].append(secret)
                reported.add((row, span))
    return [
        sorted(secrets, key=lambda s: (s.start, KINDS.index(s.kind), s.end))
        for secrets in findings
    ]


def _iter_matches(
    texts: pa.Array, pattern: re.Pattern
) -> Iterator[tuple[int, int, str, tuple[int, int]]]:
    """Yield each match's row and start, and its last group's text and span. Arrow's faster regex prefilters rows."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern.pattern)
    ).to_pylist():
        for match in pattern.finditer(texts[row].as_py()):
            yield row, match.start(), match[match.lastindex], match.span(
                match.lastindex
            )


def _redact_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for secret in sorted(secrets, key=lambda s: s.value_start):
        if not parts or secret.value_start > cursor:
            parts += [text[cursor : secret.value_start], REDACTION]
        cursor = max(cursor, secret.end)
    return "".join(parts) + text[cursor:]
