from functools import partial

import pytest

import corpus_pipeline
from cuadre.llm import bpe, queries
from cuadre.session import run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.repetition_verdicts,
    queries.simhash_components,
    queries.secret_findings,
    queries.archived_pages,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.language_model_scores,
    corpus_pipeline.run,
]


def test_pipeline_applies_every_stage(spark, corpus_dir, sample_rows, tmp_path):
    # The insults and the password are synthetic test data.
    injected_rows = [
        (20_001, generate_text(1, 2000)),
        (20_002, f"{generate_text(2, 60)} idiot. stupid moron {generate_text(3, 20)}"),
        (20_003, f"{generate_text(1, 2000)} again"),
        (20_004, f"{generate_text(4, 60)} {sample_rows['benchmark'][0][1]}"),
        (20_005, f"{generate_text(5, 60)} password=Xk29vLq8Tz", "es", "web", 0),
    ]
    tables = sample_rows | {
        "documents": sample_rows["documents"] + EDGE_CASE_ROWS + injected_rows
    }
    result = corpus_pipeline.run(spark, corpus_dir(**tables), str(tmp_path))

    stage_outputs = [
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES
    ]
    retained_ids = [
        sorted(row.doc_id % 10 for row in docs.filter("doc_id > 20000").collect())
        for docs in stage_outputs
    ]
    assert retained_ids == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5], [1, 5]]
    assert all(
        docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for docs in stage_outputs[:-1]
    )
    assert result.filter("NOT decoded_ok").isEmpty()
    redacted = bpe.decode(
        result.filter("doc_id = 20005"), queries.load_tokenizer()
    ).first()
    assert redacted.decoded == f"{generate_text(5, 60)} password=[REDACTED]"
    assert (redacted.n_chars, redacted.n_tokens, redacted.source) == (
        len(redacted.decoded),
        len(redacted.token_ids),
        "web",
    )


def test_remove_toxic_handles_toxic_labels_on_non_alphabetic_text(spark, corpus_dir):
    # The insult and the incorrect labels are synthetic test data.
    rows = [
        (
            n,
            f"{generate_text(n, 30)}. {'scoundrel' * (n % 3 == 0)} {generate_text(n + 1000, 20)}",
        )
        for n in range(120)
    ]
    mislabelled = list(enumerate(["555 0199", "!!! ###", "😀", "12\n34"], 120))
    labels = [(n, 1, int(n % 3 == 0 or n >= 120)) for n in range(124)]
    data_dir = corpus_dir(documents=rows + mislabelled, labels=labels)
    filtered_df = corpus_pipeline.remove_toxic(spark, documents(spark, rows), data_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(120) if n % 3
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_conflicting_columns(spark, corpus_dir, stage):
    base_df = documents(spark, [(1, "plain"), (None, None)])
    docs = with_conflicting_columns(
        base_df, "score", "fingerprint", "contaminated", "secrets"
    )
    assert set(stage(spark, docs, corpus_dir()).collect()) == set(docs.collect())


def test_tokenize_replaces_conflicting_columns(spark, corpus_dir):
    docs = with_conflicting_columns(
        documents(spark, [(1, None)]), "token_ids", "n_tokens", "decoded"
    )
    row = corpus_pipeline.tokenize(spark, docs, corpus_dir()).first()
    assert (row.token_ids, row.n_tokens, row.decoded_ok, row.label) == (
        [],
        0,
        True,
        "clash",
    )


def test_empty_tables_produce_empty_results(spark, corpus_dir):
    def run_query(query, data_dir):
        return query(spark, data_dir).collect()

    assert run_concurrently(
        spark, *(partial(run_query, query, corpus_dir()) for query in QUERIES)
    ) == [[]] * len(QUERIES)
