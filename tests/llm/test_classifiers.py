"""Classifier tests. The insults and low-quality text in this file are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm.quality import fit_quality, score_quality
from cuadre.llm.queries import quality_scores, toxicity_scores
from cuadre.llm.string_kernel import DECAY, MAX_GAPS, Landmarks
from cuadre.llm.svm import fit_linear_svm, sample_labelled_docs
from cuadre.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


@pytest.mark.parametrize(
    ("query", "column", "rare", "fold", "least_f1"),
    [(toxicity_scores, 2, 1, (4, 2), 0.8), (quality_scores, 1, 0, (5, 0), 0.9)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, sample_rows, query, column, rare, fold, least_f1
):
    def is_held_out(doc_id):
        return (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        )

    rows = sample_rows["documents"] + EDGE_CASE_ROWS
    flipped_labels = [
        (key, quality ^ is_held_out(key), toxic ^ is_held_out(key))
        for key, quality, toxic in sample_rows["labels"]
    ]
    edge_case_labels = [
        (9001, 0, 0),
        (9005, 1, 0),
        (9005, None, None),
        (None, 1, 1),
        (123_456, 1, 1),
    ]
    result = query(
        spark, corpus_dir(documents=rows, labels=flipped_labels + edge_case_labels)
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in result)

    true_labels = {
        label[0]: label[column]
        for label in sample_rows["labels"]
        if is_held_out(label[0])
    }
    confusion_matrix = Counter(
        (true_labels[row.doc_id] == rare, row.predicted == rare)
        for row in result
        if row.doc_id in true_labels
    )
    true_positives = confusion_matrix[True, True]
    errors = confusion_matrix[True, False] + confusion_matrix[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) >= least_f1


def test_detects_obfuscated_insults_at_any_position(spark):
    rng = random.Random(0)
    insults = ["nincompoop", "dunderhead", "scoundrel", "blockhead"]
    rows = [
        (
            n,
            f"{generate_text(n, 30)}. {rng.choice(insults) * (n % 3 == 0)} {generate_text(n + 1000, 20)}",
        )
        for n in range(240)
    ]
    labels = create_labels_df(spark, ((n, int(n % 3 == 0)) for n in range(240)))
    model = fit_toxicity(documents(spark, rows), labels, landmarks=64)
    toxic = [
        "you Scoundrel!",
        "dunderxhead",
        "nincompooop",
        "b.l.o.c.k.h.e.a.d",
        "such s c o u n d r e l",
    ]
    toxic.append(f"{generate_text(5, 3000)}. blockhead. scoundrel")
    clean = [
        generate_text(2000, 40),
        generate_text(2001, 5000),
        "the head of the block",
        "",
        None,
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(toxic + clean)), "score"),
        model,
    )
    assert {row.text: row.score >= 0.3 for row in scored.collect()} == {
        text: text in toxic for text in toxic + clean
    }


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        weights, padded = Counter(), f"\0{word}\0"
        for positions in combinations(range(len(padded)), 3):
            if (gaps := positions[2] - positions[0] - 2) <= MAX_GAPS:
                weights[tuple(padded[pos] for pos in positions)] += DECAY**gaps
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    landmarks = ["banana", "ñandú", "a"]
    words = ["banana", "bananna", "bandana", "ñan", "", "a", "zzz"]
    expected = [
        [
            sum(
                weight * extract_features(landmark).get(key, 0)
                for key, weight in extract_features(word).items()
            )
            for landmark in landmarks
        ]
        for word in words
    ]
    assert Landmarks(landmarks).similarities(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_dual_coordinate_descent_minimises_the_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 4))
    labels = points @ [2, -1, 0, 0.5] + rng.normal(size=200) > 0.5
    fitted = np.append(
        *fit_linear_svm(
            [(slice(None), point) for point in points], labels, 4, 0.5, 1e-6, 3000
        )
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(
                1 - (2 * labels - 1) * (points @ weights[:4] + weights[4]), 0
            ).sum()
        )

    assert all(
        objective(fitted) <= objective(fitted + delta)
        for delta in rng.normal(size=(200, 5)) / 100
    )


def test_sample_respects_row_and_text_size_limits(spark):
    docs = documents(spark, ((n, f"{n:010}") for n in range(100)))
    labels = create_labels_df(spark, ((n, n % 2) for n in range(200)))
    assert sample_labelled_docs(docs, labels, 30, 10_000).rows.count() == 30
    sample = sample_labelled_docs(docs, labels, 30, 125)
    assert sample.rows.count() == sample.positives + sample.negatives == 12


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_degenerate_labels_produce_valid_scores(spark, fit, score):
    docs = with_conflicting_columns(
        documents(spark, [(1, "some words"), (2, None), (3, "")]),
        "score",
        "features",
        "size",
    )
    assert {
        row.score
        for row in score(
            docs, fit(docs, create_labels_df(spark, [(1, 1), (2, 1)]))
        ).collect()
    } == {1.0}
    assert all(
        0 <= row.score <= 1
        for row in score(
            docs, fit(docs, create_labels_df(spark, [(1, 1), (2, 0)]))
        ).collect()
    )
