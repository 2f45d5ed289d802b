"""Check alignments and link scores against a reference implementation that encodes each text in one pass."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwright.llm.arrays import pack_lists
from reelwright.llm.queries import load_standard_tokenizers, tokenizer_alignment
from reelwright.llm.token_alignment import (
    align_tokenizers,
    count_links,
    groups_digest,
    score_links,
    find_shared_boundaries,
    token_groups,
)
from reelwright.runtime.staging import materialize, create_small_df
from tests.llm.support import count_rows, documents, make_edge_case_rows, stored


@pytest.fixture(scope="module")
def plain_groups():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )

    def piece_to_bytes(token_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        # Byte-level tokens use one character per byte.
        a_ends = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate((len(piece_to_bytes(n)) for n in b_ids), initial=0)
            )
        }
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a_ids[a_ends[x] : a_ends[y]], b_ids[b_ends[x] : b_ends[y]])
            for x, y in pairwise(boundaries)
        ]

    return align_text


def reference_scores(rows: list[tuple]) -> Counter:
    """Compute the expected scores for ``(doc_id, groups)`` rows in pure Python."""
    links_per_doc = [Counter() for _ in rows]
    for link_counts, (_, groups) in zip(links_per_doc, rows, strict=True):
        for a, b in groups:
            link_counts.update(
                {
                    (x, y): m * n
                    for x, m in Counter(a).items()
                    for y, n in Counter(b).items()
                }
            )
    doc_freqs = Counter(pair for link_counts in links_per_doc for pair in link_counts)
    max_doc_freqs = Counter()
    expected = Counter()
    for (x, _), doc_freq in doc_freqs.items():
        max_doc_freqs[x] = max(max_doc_freqs[x], doc_freq)
    for link_counts, (doc_id, groups) in zip(links_per_doc, rows, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            link_counts.total(),
        )
        n_best = sum(
            count
            for pair, count in link_counts.items()
            if doc_freqs[pair] == max_doc_freqs[pair[0]]
        )
        count_sum = sum(count * doc_freqs[pair] for pair, count in link_counts.items())
        expected[
            doc_id,
            *sizes,
            n_best,
            count_sum,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        ] += 1
    return expected


def make_alignments(spark, rows: list[tuple]):
    """Build an alignment DataFrame from ``(doc_id, a_tokens, b_tokens, a_group_sizes, b_group_sizes)`` rows."""
    doc_ids, *list_columns = zip(*rows, strict=True)
    columns = (
        doc_ids,
        *(map(len, column) for column in list_columns[:3]),
        pack_lists(*map(pa.array, list_columns)).to_pylist(),
    )
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups binary"
    return create_small_df(spark, zip(*columns, strict=True), schema)


def scores(aligned_df, max_broadcast_pairs: int) -> Counter:
    passthrough_cols = {name: F.col(name) for name in ("n_a", "n_b", "n_groups")}
    scored_df = score_links(
        aligned_df,
        count_links(aligned_df),
        max_broadcast_pairs,
        **passthrough_cols,
        digest=groups_digest(),
    )
    return count_rows(
        scored_df,
        "doc_id",
        *passthrough_cols,
        "n_links",
        "n_best",
        "count_sum",
        "digest",
    )


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9])
def test_find_shared_boundaries_matches_set_intersection(density):
    rng = np.random.default_rng(1)
    text_offsets = np.array([0, 0, 1, 700, 700, 5000])
    a, b = (
        np.union1d(np.flatnonzero(rng.random(5000) < density), text_offsets)
        for _ in range(2)
    )
    a_indices, b_indices = find_shared_boundaries(
        a, b, np.searchsorted(a, text_offsets), np.searchsorted(b, text_offsets)
    )
    assert (
        a[a_indices].tolist() == b[b_indices].tolist() == np.intersect1d(a, b).tolist()
    )


def test_query_matches_reference(spark, sample_dir, plain_groups):
    rows = [
        (doc_id, plain_groups(text))
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    assert count_rows(tokenizer_alignment(spark, sample_dir), "*") == reference_scores(
        rows
    )


def test_broadcast_and_join_scoring_match_reference_on_edge_cases(spark, plain_groups):
    rng = random.Random(2)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x1c",
        "a",
        "the",
        "'s",
        "é",
        "字",
        "😀",
        "12",
        "<s>",
        "<0x41>",
    ]
    random_rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for n in range(1500)
    ]
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        (20, "a <|endoftext|> b "),
        (21, "a piece mark ▁ is lost"),
        (22, " "),
    ]
    expected = reference_scores([(doc_id, plain_groups(text)) for doc_id, text in rows])
    assert expected[21, 0, 0, 0, 0, 0, 0, ""] == 1
    aligned_df = materialize(
        align_tokenizers(documents(spark, rows), *load_standard_tokenizers()), "aligned"
    )
    unpacked_rows = (
        aligned_df.filter("doc_id BETWEEN 100 AND 200")
        .select("doc_id", token_groups())
        .collect()
    )
    assert sorted(unpacked_rows) == [
        (doc_id, plain_groups(text)) for doc_id, text in random_rows[:101]
    ]
    for max_broadcast_pairs in (0, 50, 1_000_000):
        assert scores(aligned_df, max_broadcast_pairs) == expected


def test_counts_links_in_large_group_without_cartesian_product(spark):
    a, b = [7] * 300_000 + [8], [1] + [2] * 200_000
    aligned_df = make_alignments(
        spark, [(1, a, b, [len(a)], [len(b)]), (2, [7], [2], [1], [1])]
    )
    assert scores(aligned_df, 10) == reference_scores(
        [(1, [(a, b)]), (2, [([7], [2])])]
    )


def test_marks_all_tied_top_links_as_best(spark):
    rows = [
        (1, [5], [1, 2], [1], [2]),
        (2, [5, 5], [1, 2], [1, 1], [1, 1]),
        (3, [5], [3], [1], [1]),
    ]
    counts_df = count_links(make_alignments(spark, rows))
    assert count_rows(counts_df, "*") == Counter(
        [(5, 1, 2, True), (5, 2, 2, True), (5, 3, 1, False)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_corpus_without_tokens(spark, rows):
    aligned_df = align_tokenizers(documents(spark, rows), *load_standard_tokenizers())
    assert scores(aligned_df, 10) == reference_scores(
        [(doc_id, []) for doc_id, _ in rows]
    )
