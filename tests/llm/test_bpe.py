"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import os
import random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_document_rows,
    prose,
)
from tracksieve.llm import bpe

TRICKY = [
    "I'll say it's   spaced \n\n out ",
    "a<|endoftext|> b <|endoftext|><|endoftext|><|endoftext",
    "aaaaaaaaaaaaaaaaa ================ 1234567890123",
    " " * 5_000 + "end",
]


@pytest.fixture(scope="module")
def ours():
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def theirs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(path)


def test_encoded_documents_match_reference_and_round_trip(spark, ours, theirs):
    rows = make_document_rows(
        [*TRICKY, *EDGE_CASE_TEXTS, prose(random.Random(0), 30_000)]
    )
    encoded_df = bpe.encode_documents(documents(spark, rows), ours)
    assert to_multiset(
        (row.doc_id, *row.token_ids) for row in encoded_df.collect()
    ) == to_multiset((doc_id, *theirs.encode(text or "").ids) for doc_id, text in rows)
    decoded_df = bpe.decode_documents(encoded_df, ours)
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("ab 's\n\t1!é\x1c\x85　"))
def test_encode_matches_reference_for_arbitrary_text(ours, theirs, text):
    assert ours.encode(text).tolist() == theirs.encode(text).ids


def test_pre_tokenization_matches_reference_across_unicode(ours, theirs):
    # Whether 's becomes its own pre-token depends on the class of the preceding character.
    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x20000), *range(0x2B700, 0x33500)]
    )
    text = "".join(f"{character}'s" for character in characters)
    for input_text in (text[:3_000], text):
        assert ours.encode(input_text).tolist() == theirs.encode(input_text).ids


def test_decode_matches_reference_for_invalid_utf8(ours, theirs):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(256), 50_256, 15_496], k=rng.randrange(12))
        for _ in range(500)
    ]
    assert ours.decode(pa.array([*id_lists, None, [None]])) == [
        *theirs.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_empty_table(spark, ours):
    encoded_df = bpe.encode_documents(documents(spark, []), ours)
    assert bpe.decode_documents(encoded_df, ours).collect() == []
