import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwright.llm.bpe import (
    TrieEncoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from reelwright.llm.queries import load_standard_vocabulary, token_round_trip
from tests.llm.support import count_rows, documents, make_edge_case_rows, stored

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x85",
    "\x1c",
    "　",
    "'",
    "'s",
    "'ll",
    "'r",
    "e",
    "S",
    "a",
    "aaa",
    "é",
]
EDGE_CASE_FRAGMENTS += [
    "1",
    "²",
    "!",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
    "字",
    "😀",
    "́",
    "the",
    "ing",
    "====",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> TrieEncoder:
    return TrieEncoder(vocabulary)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=12,
    )
)
def test_edge_case_encoding_matches_tokenizers_library(encoder, library, texts):
    ids = [
        row for _, rows in encoder.encode(pa.array(texts)) for row in rows.to_pylist()
    ]
    assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_unicode_tokenization_matches_tokenizers_library(encoder, library):
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s {chr(code_point)}1"
            for code_point in code_points[i : i + 512]
        )
        for i in range(0, len(code_points), 512)
    ]
    ids = [
        row for _, rows in encoder.encode(pa.array(texts)) for row in rows.to_pylist()
    ]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [i for i, encoding in enumerate(expected) if encoding.ids != ids[i]] == []


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip(spark, vocabulary, library, rows):
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    expected = Counter(
        (doc_id, tuple(library.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_df.collect())
        == expected
    )
    assert count_rows(decode_documents(encoded_df, vocabulary), "*") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_replaces_truncated_utf8_and_skips_unknown_ids(vocabulary, library):
    truncated_ids = library.encode("a😀", add_special_tokens=False).ids[:-1]
    decoded = vocabulary.decode(
        pa.array(
            [truncated_ids, [50256, 999_999, None, -1], None], pa.list_(pa.int32())
        )
    )
    assert decoded.to_pylist() == [library.decode(truncated_ids), "<|endoftext|>", ""]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_tokenizers_library(spark, sample_dir, library):
    expected = Counter()
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        ] += 1
    assert count_rows(token_round_trip(spark, sample_dir), "*") == expected
