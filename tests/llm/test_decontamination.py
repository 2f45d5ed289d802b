import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelwright.llm import decontamination
from reelwright.llm.cgk import (
    MAX_WORDS,
    STRIDE,
    edit_distances,
    index_passages,
    long_edit_distance,
)
from reelwright.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from reelwright.llm.queries import benchmark_contamination
from tests.llm.support import (
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage: list, text: list) -> int:
    """Compute the minimum edit distance from the passage to any substring of the text by dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_bit_parallel_edit_distances_match_reference():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(1, MAX_WORDS, 99), MAX_WORDS)
    windows = rng.integers(0, 4, (100, 80))
    passages = rng.integers(1, 4, (100, MAX_WORDS)) * (
        np.arange(MAX_WORDS) < sizes[:, None]
    )
    expected = [
        min_substring_edit_distance(passages[n, :size].tolist(), windows[n].tolist())
        for n, size in enumerate(sizes)
    ]
    assert edit_distances(passages, sizes, windows).tolist() == expected


def test_fuzzy_matching_has_high_recall_and_no_false_positives(spark):
    rng = random.Random(3)
    items = [(n, generate_text(n, 10 + n)) for n in range(50)]
    rows, expected = [], {}
    for doc_id in range(800):
        item = items[doc_id % 50][1].split()
        max_edits = int(len(item) * MatchRule().max_error + 1e-9)
        words = list(item)
        for _ in range(rng.choice([0, max_edits, max_edits, max_edits + 2])):
            position = rng.randrange(len(words))
            edit_type = rng.randrange(3)
            words[position : position + (edit_type > 0)] = [
                generate_text(rng.random(), 1)
            ] * (edit_type < 2)
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, doc_id % 23)} {' '.join(words)} {generate_text(2000 + doc_id, doc_id % 7)}",
            )
        )
        if (
            distance := min_substring_edit_distance(item, rows[-1][1].split())
        ) <= max_edits:
            expected[doc_id] = ([doc_id % 50], distance)
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), block_bytes=6000
    )
    matches = {
        row.doc_id: (row.item_ids, row.edit_distance)
        for row in result_df.collect()
        if row.contaminated
    }
    assert all(expected.get(doc_id) == match for doc_id, match in matches.items())
    assert {
        doc_id for doc_id, (_, distance) in expected.items() if distance == 0
    } <= matches.keys()
    assert (
        np.mean(
            [
                doc_id in matches
                for doc_id, (_, distance) in expected.items()
                if distance
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("max_error", [0.15, 0.5])
def test_search_keeps_all_candidates_within_edit_threshold(max_error):
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(8, MAX_WORDS, 59), MAX_WORDS)
    passages = rng.integers(1, 3000, (60, MAX_WORDS), np.int32) * (
        np.arange(MAX_WORDS) < sizes[:, None]
    )
    copies = np.concatenate([passages[n % 60, : sizes[n % 60]] for n in range(600)])
    symbols = np.pad(copies * (rng.random(len(copies)) > max_error), 2 * MAX_WORDS)
    starts = np.arange(2 * MAX_WORDS, 2 * MAX_WORDS + len(copies), STRIDE)
    index = index_passages(passages, max_error, target_recall=0.3)

    passage_ids, positions = np.hstack(
        [batch for walk in index.walks for batch in walk.candidates(symbols, starts)]
    )
    positions = positions // STRIDE * STRIDE
    margin = index.allowed.max() + STRIDE
    windows = symbols[positions[:, None] + np.arange(-margin, MAX_WORDS + margin)]
    distances = edit_distances(passages[passage_ids], sizes[passage_ids], windows)
    expected = np.stack([passage_ids, positions, distances])[
        :, distances <= index.allowed[passage_ids]
    ]
    assert (distances == index.allowed[passage_ids]).any()
    assert set(map(tuple, index.search(symbols, starts).T)) == set(
        map(tuple, expected.T)
    )


def test_distinguishes_items_with_shared_template(spark):
    template = generate_text(0, 24)
    items = [(n, f"{template} {generate_text(100 + n, 12)}") for n in range(1000)]
    rows = [
        (1, f"{template} " * 10),
        (2, f"{generate_text(1)} {items[234][1]} {template}"),
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert {row.doc_id: row.item_ids for row in result_df.collect()} == {
        1: [],
        2: [234],
    }


def test_detects_partial_match_at_any_offset_of_long_item(spark):
    words = generate_text(5, 128).split()
    rows = [
        (1000 * size + offset, " ".join(words[offset : offset + size]))
        for size in (80, 104)
        for offset in range(129 - size)
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    )
    assert sorted(result_df.collect()) == [
        (doc_id, False, [], None, [1], True) for doc_id, _ in rows
    ]


def test_long_edit_distance_matches_reference():
    rng = random.Random(0)
    for size in (1, 63, 64, 65, 200):
        item = rng.choices(range(3), k=size)
        window = rng.choices(range(4), k=230)
        assert long_edit_distance(item, window) == min_substring_edit_distance(
            item, window
        )


def test_verifies_long_items_in_full_and_reports_partial_matches_separately(spark):
    rng = random.Random(4)
    items = [(size, generate_text(size, size)) for size in (64, 65, 130, 400)]
    rows = []
    expected = []
    for size, item in items:
        for edit_rate in (0, 0.05, 0.1, 0.3):
            words = item.split()
            for _ in range(int(edit_rate * size)):
                # Leave the leading words unedited so that at least one passage still matches.
                position = rng.randrange(min(size // 2 + 1, 60), len(words))
                edit_type = rng.randrange(3)
                words[position : position + (edit_type > 0)] = ["other"] * (
                    edit_type < 2
                )
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), 97 * len(rows) % 500)} {' '.join(words)} {generate_text(1, 9)}",
                )
            )
            distance = min_substring_edit_distance(item.split(), rows[-1][1].split())
            expected.append(
                ([size], distance, [])
                if distance <= 0.15 * size
                else ([], None, [size] * (size > 64))
            )
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, MatchRule(drop_partial=False))
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (*match, bool(match[0])) for match in expected
    ]


def test_short_item_is_always_reported_but_only_drops_documents_it_mostly_covers(spark):
    items = [(7, generate_text(7, 7)), (8, generate_text(8, 8))]
    rows = [
        (1, items[0][1]),
        *(
            (size, f"{generate_text(1)} {item} {generate_text(2)}")
            for size, item in items
        ),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "item_ids", "dropped"
    )
    assert sorted(result_df.collect()) == [
        (1, True, [7], True),
        (7, True, [7], False),
        (8, True, [8], True),
    ]
    assert count_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == {(7,): 1}


@pytest.mark.parametrize(
    ("max_error", "others"), [(0.15, []), (0.4, [(99, generate_text(99, 12))])]
)
def test_finds_all_short_item_matches(spark, max_error, others):
    rng = random.Random(2)
    items = [(n, " ".join(rng.choices("abcd", k=1 + n % 7))) for n in range(28)]
    rows = [(n, " ".join(rng.choices("abcde", k=n % 30))) for n in range(120)]
    rule = MatchRule(max_error)
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items + others, ITEMS_SCHEMA), rule
    )
    assert {row.doc_id: row.item_ids for row in result_df.collect()} == {
        doc_id: [
            item_id
            for item_id, item in items
            if min_substring_edit_distance(item.split(), text.split())
            <= max_error * len(item.split())
        ]
        for doc_id, text in rows
    }


def test_recall_when_document_starts_with_left_truncated_item(spark):
    items = [(n, generate_text(n, 27 + n % 38)) for n in range(400)]
    prefix_lengths = {
        n: int(len(item.split()) * MatchRule().max_error + 1e-9) for n, item in items
    }
    rows = [
        (
            n,
            f"{' '.join(item.split()[prefix_lengths[n] :])} {generate_text(1000 + n, n % 9)}",
        )
        for n, item in items
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    matches = [row for row in result_df.collect() if row.contaminated]
    assert all(
        (row.item_ids, row.edit_distance) == ([row.doc_id], prefix_lengths[row.doc_id])
        for row in matches
    )
    assert len(matches) >= 0.93 * len(rows)


def test_benchmark_is_indexed_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()

    def index_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise RuntimeError("Indexed outside of a task")
        return index_passages(*args)

    monkeypatch.setattr(decontamination, "index_passages", index_on_executor_only)
    rows = [(n, generate_text(n, 20)) for n in range(6)]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, rows, ITEMS_SCHEMA), block_bytes=600
    )
    assert {row.doc_id: row.item_ids for row in result_df.collect()} == {
        n: [n] for n in range(6)
    }


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(generate_text(1, 200_000).split()[-20:])
    long_item = generate_text(8, 300)
    items = [
        (1, generate_text(3)),
        (1, generate_text(3)),
        (2, suffix),
        (3, None),
        (4, ""),
        (5, "x"),
        (None, generate_text(4)),
        (6, long_item),
    ]
    items.append((7, "天地玄黃宇宙洪荒日月盈昃"))
    rows = [
        *make_edge_case_rows(),
        (11, " ".join(long_item.split()[50:200])),
        (12, "“" + generate_text(3).upper().replace(" ", ",\n") + "”"),
    ]
    rows.append((13, "文曰天地玄黃，宇宙洪荒。日月盈昃也"))
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    results = find_contamination(docs_df, benchmark_df).collect()
    assert len(results) == len(rows)
    assert Counter(
        (row.doc_id, *row.item_ids, *row.partial_item_ids)
        for row in results
        if row.dropped
    ) == Counter(
        [
            (4, 5),
            (5, 1),
            (None, 1),
            (None, None),
            (7, 2),
            (8, 2),
            (11, 6),
            (12, 1),
            (13, 7),
        ]
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert count_rows(decontaminated_df, "doc_id") == Counter(
        (row.doc_id,) for row in results if not row.dropped
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, generate_text(1))]),
        ([(1, generate_text(1))], []),
        ([(1, None)], [(1, generate_text(1))]),
    ],
)
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (1, False, [], None, [], False)
    ] * len(rows)


def test_query_finds_all_exact_matches_and_respects_edit_threshold(spark, sample_dir):
    def load_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        return {
            row_id: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for row_id, text in stored(sample_dir, table, id_column, "text")
        }

    items = load_normalized_texts("benchmark", "item_id")
    texts = load_normalized_texts("documents", "doc_id")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = {
        (row.doc_id, item_id)
        for row in benchmark_contamination(spark, sample_dir).collect()
        for item_id in row.item_ids
    }
    assert exact_matches and exact_matches <= matches
    for doc_id, item_id in matches - exact_matches:
        assert min_substring_edit_distance(
            items[item_id].split(), texts[doc_id].split()
        ) <= 0.15 * len(items[item_id].split())
