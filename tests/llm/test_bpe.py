import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    make_documents,
)
from wishlens.llm import bpe

ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]))
TRICKY_TEXT = st.text("al1's \n\t\x1c\x85\xa0")


def build_tiktoken_encoding(vocabulary):
    ranks = dict(
        zip(
            vocabulary.entries["bytes"].to_pylist(),
            vocabulary.entries["token"].to_pylist(),
        )
    )
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    vocabulary = bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return bpe.Codec(vocabulary), build_tiktoken_encoding(vocabulary)


def assert_matches_tiktoken(codec, reference_encoding, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=15)
@given(st.lists(ANY_TEXT | TRICKY_TEXT, min_size=20))
def test_encoding_matches_tiktoken_for_arbitrary_text(codecs, texts):
    assert_matches_tiktoken(*codecs, texts)


def test_encodes_words_of_any_length(codecs):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    lengths = (bpe.MAX_SQL_WORD_LENGTH, bpe.MAX_SQL_WORD_LENGTH + 1, len(letters))
    assert_matches_tiktoken(
        *codecs,
        [word[:length] for word in (letters, "a" * 20_001) for length in lengths],
    )
    assert_matches_tiktoken(*codecs, ["", ""])


def test_ties_merge_leftmost_pair_and_vocabulary_words_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aab": 256,
        b"aa": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    vocabulary = bpe.build_vocabulary(ranks)
    assert_matches_tiktoken(
        bpe.Codec(vocabulary),
        build_tiktoken_encoding(vocabulary),
        ["aaa", "aaab", "aaaab", "xyz", "xyzx"],
    )
    with pytest.raises(duckdb.Error, match="Unknown token id 300"):
        bpe.Codec(vocabulary).decode(pa.array([[97, 300]], pa.list_(pa.int32())))


def test_encode_decode_round_trip_preserves_documents(spark):
    vocabulary = bpe.load_vocabulary()
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " ".join(prose(0, 150_000, vocabulary=500)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = make_documents(spark, rows, partitions=2)
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for row, (doc_id, text) in zip(
        collect_sorted_by_id(bpe.round_trip(docs, vocabulary)), rows, strict=True
    ):
        ids = encode(text or "")
        assert row == (
            doc_id,
            len(ids),
            np.array(ids, "<u4").tobytes(),
            (text or "").encode(),
        )
    decoded = collect_sorted_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]
