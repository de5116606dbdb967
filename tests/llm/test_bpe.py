import os
import sys
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm import bpe
from cuadre.llm.queries import TOKENIZER_FILE, load_tokenizer, token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    digest,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_and_decoded_text_match_reference_tokenizer(
    spark, corpus_dir, sample_rows, library
):
    rows = (
        sample_rows["documents"]
        + EDGE_CASE_ROWS
        + [(9100, "a<|endoftext|> b <|endoftext|><|endoftext|><|endof")]
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = encode_ids(library, text)
        expected[
            doc_id,
            len(ids),
            digest(ids),
            digest([library.decode(ids, skip_special_tokens=False)]),
        ] += 1
    assert (
        row_multiset(token_round_trip(spark, corpus_dir(documents=rows)), "*")
        == expected
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab '\n\t1.-=s"), min_size=1, max_size=8))
def test_arbitrary_text_matches_reference_tokenizer_and_round_trips(
    tokenizer, library, texts
):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_ids(library, text) for text in texts]
    assert tokenizer.decode(encoded) == texts


def test_character_classes_match_reference_tokenizer(tokenizer, library):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s ".join(characters[start : start + 50]) + "'s"
        for start in range(0, len(characters), 50)
    ]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != encode_ids(library, text)
    ] == []


def test_decode_skips_null_and_out_of_range_ids(spark, tokenizer):
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, [127])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), tokenizer
    )
    assert row_multiset(decoded, "doc_id", "decoded") == Counter(
        [(1, ""), (2, ""), (3, "ab"), (4, "�")]
    )


def test_encode_replaces_conflicting_column_and_preserves_others(spark, tokenizer):
    docs = with_conflicting_columns(documents(spark, [(1, "Hello world")]), "token_ids")
    encoded = bpe.encode(docs, tokenizer)
    assert encoded.columns == docs.columns
    assert encoded.first().asDict() == docs.first().asDict() | {
        "token_ids": [15496, 995]
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
