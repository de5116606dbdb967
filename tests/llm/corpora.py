"""Small test corpora. All texts, insults and credentials are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñe ça öl 語".split()
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "One"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9005, "the same id with another text"),
    (None, "no id at all"),
    (None, None),
    (-7, "É é x\x00y\x1f z 😀 İ K\r\n\r\nend\n"),
    (9006, generate_text(-1, 60_000)),
    (9007, "x" * 20_000),
    (9008, "echo " * 3000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        3
    )


def with_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns to ``docs`` whose names collide with the operators' output and internal columns."""
    internal_cols = (
        "_",
        "__",
        "_key",
        "key",
        "label",
        "count",
        "word",
        "group",
        "member",
        "start",
        "text_hash",
        "a.b",
    )
    return docs.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in dict.fromkeys((*internal_cols, *output_cols))
        ),
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def digest(parts: Iterable) -> str:
    return sha256(",".join(map(str, parts)).encode()).hexdigest()


def partition(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the graph's connected components, using a naive reference implementation."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))
