import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from cuadre.llm import context_mixing
from cuadre.llm.arrays import sigmoid
from cuadre.llm.context_mixing import (
    ADAPTATION_RATE,
    fit_context_mixing,
    score_context_mixing,
)
from cuadre.llm.queries import language_model_scores
from cuadre.llm.unigram import fit_unigram, score_unigram
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), None]


def unigram_scores(rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        tokens = tokenize_text(text)
        score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        yield str(doc_id), len(tokens), sum(token in counts for token in tokens), score


def assert_close(actual, expected):
    actual, expected = sorted(actual), sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(
        documents(spark, ((n, generate_text(n, 400)) for n in range(150))),
        shard_grams=20_000,
    )


def test_models_are_fitted_on_training_documents_only(spark, corpus_dir, sample_rows):
    rows = sample_rows["documents"] + EDGE_CASE_ROWS
    train_rows = [
        row
        for row in rows
        if row[0] is None or zlib.crc32(str(row[0]).encode()) % 5 != 1
    ]
    result = language_model_scores(spark, corpus_dir(documents=rows)).collect()
    assert_close(
        [(str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in result],
        unigram_scores(rows, train_rows),
    )
    assert {row.train_tokens for row in result} == {
        sum(len(tokenize_text(text)) for _, text in train_rows)
    }
    assert np.median([row.bits_per_byte for row in result if row.held_out]) < 2.5

    train_result = language_model_scores(
        spark, corpus_dir(documents=train_rows)
    ).collect()
    assert sorted(row.score for row in train_result) == pytest.approx(
        sorted(row.score for row in result if not row.held_out)
    )


def test_words_beyond_broadcast_limit_fall_back_to_join(strained):
    rows = [(n, generate_text(n, 80)) for n in range(30)] + EDGE_CASE_ROWS[:10]
    docs = with_conflicting_columns(documents(strained, rows), "n_known")
    scored = score_unigram(
        docs, fit_unigram(documents(strained, rows[10:])), broadcast_words=30
    ).collect()
    actual = [
        (str(row.doc_id), row.n_tokens, row.n_known, row.unigram_log10)
        for row in scored
    ]
    assert_close(actual, unigram_scores(rows, rows[10:]))


@pytest.mark.parametrize("history", [b" bac", b"\n\n\n\n", b"@@@@"])
def test_next_byte_probabilities_sum_to_one(model, history):
    packed_ngrams = int.from_bytes(history) << 8 | np.arange(256)
    assert sigmoid(model.opinions(packed_ngrams)).prod(axis=2).sum(
        axis=0
    ) == pytest.approx(1, abs=1e-4)


def test_model_adapts_within_but_not_across_documents(model):
    reversed_text = generate_text(999, 3000)[::-1]
    adaptive, frozen = (
        model.measure(pa.array([reversed_text]), rate)["bits_per_byte"][0]
        for rate in (ADAPTATION_RATE, 0)
    )
    assert adaptive < 0.9 * frozen
    batch_scores = model.measure(
        pa.array([reversed_text * 2, reversed_text, "", reversed_text])
    )["bits_per_byte"]
    assert batch_scores[[1, 3]] == pytest.approx(adaptive)


def test_scoring_closure_excludes_model_counters(spark, model, monkeypatch):
    original_annotate = context_mixing.annotate
    closure_sizes = []

    def annotate_spy(docs, measure, schema):
        closure_sizes.append(len(cloudpickle.dumps(measure)))
        return original_annotate(docs, measure, schema)

    monkeypatch.setattr(context_mixing, "annotate", annotate_spy)
    text = generate_text(999, 100)
    scored = score_context_mixing(documents(spark, [(1, text)]), model).first()
    assert scored.bits_per_byte == pytest.approx(
        model.measure(pa.array([text]))["bits_per_byte"][0]
    )
    assert max(closure_sizes) < 1 << 20


def test_peak_memory_is_bounded_for_large_batches(model):
    text = generate_text(999, 1000)
    texts = pa.array([text] * ((4 << 20) // len(text.encode())))
    tracemalloc.start()
    try:
        scores = model.measure(texts)["bits_per_byte"]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scores == pytest.approx(model.measure(texts[:1])["bits_per_byte"][0])
    assert peak < 64 << 20


def test_unseen_text_compresses_better_than_gzip_and_noise_baselines(spark, model):
    text = generate_text(999, 3000)
    rows = [
        (1, text),
        (2, text[::-1]),
        (3, text.replace(" ", " \n\t").replace("b", "B")),
        (4, None),
    ]
    original_row, reversed_row, reformatted_row, null_row = (
        score_context_mixing(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert original_row.n_bytes == len(text.encode()) + 1 and null_row.n_bytes == 1
    assert (
        original_row.bits_per_byte
        < 0.85 * 8 * len(zlib.compress(text.encode(), 9)) / original_row.n_bytes
    )
    assert reversed_row.bits_per_byte > 2 * original_row.bits_per_byte
    assert reformatted_row.log10_probability == pytest.approx(
        -original_row.bits_per_byte * original_row.n_bytes * math.log10(2)
    )
