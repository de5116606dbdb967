"""Count the words in a corpus and select a size-limited vocabulary of the most frequent ones."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from cuadre.llm.corpus import Columns, map_batches, sanitized_text
from cuadre.llm.words import WHITESPACE, Words


def word_counts(docs: DataFrame, separators: bytes = WHITESPACE) -> DataFrame:
    """Return ``(word, count)`` over all texts, with A-Z lower-cased. Counts are pre-aggregated before the shuffle."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = Words(pc.ascii_lower(batch["text"]), separators)
        return {"word": words.vocabulary, "count": np.bincount(words.codes)}

    partial_counts = map_batches(
        docs.select(sanitized_text().alias("text")),
        count_words,
        "word string, count bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter the materialised ``counts`` by the lowest power-of-two threshold that keeps at most ``limit`` words.

    This avoids a sort and limit, which would collect ``limit`` words from every partition onto a single node.
    """
    log2_bucket = floor(log2("count"))
    histogram = dict(counts.groupBy(log2_bucket).count().collect())
    valid_cutoffs = [
        cutoff
        for cutoff in range(65)
        if sum(n for bucket, n in histogram.items() if bucket >= cutoff) <= limit
    ]
    return counts.filter(log2_bucket >= min(valid_cutoffs))
