"""Test automaton-based run detection against a brute-force search over all periods."""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from reelwright.llm.periodic_runs import (
    RunRule,
    find_periodic_runs,
    find_runs,
    summarize_runs,
)
from tests.llm.support import (
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    min_periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(rule.min_words, rule.min_repeats * period):
                min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(
    doc_id: int | None, words: list[str], rule: RunRule = RunRule()
) -> tuple:
    runs = reference_runs(words, rule)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed)
        ),
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices(["a", "b", "c ", "É"], k=rng.randint(1, 2))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def test_runs_match_brute_force_for_all_short_sequences():
    rule = RunRule(min_words=2, min_repeats=2)
    for symbols in [*product((0, 1), repeat=11), *product((0, 1, 2), repeat=7)]:
        assert sorted(find_runs(symbols, rule)) == sorted(reference_runs(symbols, rule))


def test_runs_match_brute_force_for_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 1500:
        previous, word = word, word + previous
    assert sorted(find_runs(word, RunRule(2, 2))) == sorted(
        reference_runs(word, RunRule(2, 2))
    )


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 2), RunRule(11, 3)], ids=str)
def test_summary_matches_brute_force_for_nested_and_overlapping_runs(spark, rule):
    rng = random.Random(5)
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(["", *generate_nested_repeats(rng)]))
        for n in range(300)
    ]
    rows += [(None, "a a a"), (None, "a a a"), (7, "x y " * 4 + "z " + "u v " * 4)]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    expected = Counter(
        reference_summary(doc_id, split_words(text), rule) for doc_id, text in rows
    )
    assert (
        count_rows(
            summarize_runs(find_periodic_runs(documents(spark, rows), rule)), "*"
        )
        == expected
    )


def test_summary_matches_brute_force_for_sample_documents(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected = Counter(
        reference_summary(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert sum(summary[1] for summary in expected) > 10
    assert (
        count_rows(summarize_runs(find_periodic_runs(documents(spark, rows))), "*")
        == expected
    )


def test_finds_runs_in_long_texts_without_truncation(spark):
    prefix = " ".join(f"w{n}" for n in range(200_000))
    phrase = generate_text(2, 30_000)
    rows = [(1, f"{prefix} {' '.join([phrase] * 4)} end."), (2, "la " * 200_000)]
    results = {
        row.doc_id: row for row in find_periodic_runs(documents(spark, rows)).collect()
    }
    assert (
        results[1].runs == [(200_000, 120_000, 30_000)]
        and results[1].collapsed == f"{prefix} {phrase} end."
    )
    assert results[2].runs == [(0, 200_000, 1)] and results[2].collapsed == "la"


def test_empty_input_returns_no_rows(spark):
    assert summarize_runs(find_periodic_runs(documents(spark, []))).count() == 0


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two periods"):
        RunRule(min_repeats=1)
