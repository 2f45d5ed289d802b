import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from reelwright.llm import suffix_dedup
from reelwright.llm.queries import repeated_passage_removal
from reelwright.llm.suffix_dedup import remove_repeated_passages
from reelwright.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)


def brute_force_dedup(rows: list[tuple], length: int = 50) -> Counter:
    texts = [(n, (text or "").encode()) for n, text in rows]
    first_doc_by_window = {}
    expected = Counter()
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(
                b
                for b, is_removed in zip(text, removal_mask, strict=True)
                if not is_removed
            ),
        ] += 1
    return expected


def results(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


# A hash base of 1 forces collisions between all permutations of the same bytes.
@pytest.mark.parametrize("options", [{}, {"base": 1}], ids=["plain", "colliding"])
def test_sort_suffixes_returns_order_and_lcp_lengths(options):
    matrix = (np.random.default_rng(0).random((60, 64)) < 0.08).astype(np.uint8) * 200
    rows, columns = np.divmod(np.arange(60 * 30), 30)
    order, lcp_lengths = sort_suffixes(matrix, rows, columns, 35, **options)
    suffixes = [matrix[rows[i], columns[i] : columns[i] + 35].tobytes() for i in order]
    assert sorted(order) == list(range(len(rows))) and suffixes == sorted(suffixes)
    assert lcp_lengths.tolist() == [
        len(commonprefix(suffixes[i : i + 2])) for i in range(len(rows) - 1)
    ]


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = generate_text(0)[:50]
    rows = [
        (1, f"<{passage}>{passage}"),
        (2, f"[{passage[:49]}]"),
        (3, f"({passage})"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert [doc_id for doc_id, row in results_by_id.items() if row.spans] == [3]
    assert (list(map(tuple, results_by_id[3].spans)), results_by_id[3].kept) == (
        [(1, 51)],
        b"()",
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_matches_brute_force(spark, rows):
    assert results(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize(("length", "hot_pieces"), [(50, 0), (16, 50_000), (128, 0)])
def test_deduplicates_frequent_passage_and_overlapping_excerpts(
    spark, length, hot_pieces
):
    rng = random.Random(1)
    source = generate_text(7, 3000)
    excerpts = [
        source[start : start + rng.randint(10, 300)]
        for start in rng.choices(range(len(source)), k=900)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 40)}é{generate_text(0, 30) * (n % 3 == 0)}{text}{'ab' * (n % 70)}",
        )
        for n, text in enumerate(excerpts)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), length, hot_pieces)
    assert results(result_df) == brute_force_dedup(rows, length)


def test_large_corpus_path_with_long_anchors_and_two_stages_matches_brute_force(
    spark, monkeypatch
):
    assert [
        suffix_dedup._anchor_bytes(size, 50) for size in (0, 10**9, 10**14)
    ] == [12, 12, 19]
    monkeypatch.setattr(suffix_dedup, "_anchor_bytes", lambda *_: 19)
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 2)
    rows = [
        (n, f"{generate_text(n, 300)} {generate_text(n % 40, 5 + n % 30)}")
        for n in range(900)
    ]
    assert results(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_dedup(rows)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(stored(sample_dir, "documents", "doc_id", "text"))
    assert count_rows(repeated_passage_removal(spark, sample_dir), "*") == Counter(
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in expected
    )
