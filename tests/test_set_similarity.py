"""Test that similarity search on long templated titles matches brute force and the cost per query stays flat."""

import random

import numpy as np
import pytest

from reelwright.functions.similarity import Threshold
from reelwright.operators import set_similarity
from reelwright.operators.title_search import find_best_matches, find_top_matches
from tests.support import values
from tests.test_title_joins import (
    make_entries_df,
    make_queries_df,
    generate_phrases,
    similarity,
)

SHOW_TITLE = "the late night news from the capital with anna"


def dated(
    rng: random.Random,
    count: int,
    num_choices: int,
    num_slots: int = 3,
    show: str = SHOW_TITLE,
) -> list[str]:
    """Generate titles of ``show`` followed by ``num_slots`` words, each sampled from ``num_choices`` values."""
    suffixes = (
        " ".join(
            f"{slot}{rng.randrange(num_choices):03d}"
            for slot in "abcdefghij"[:num_slots]
        )
        for _ in range(count)
    )
    return [f"{show} {suffix}" for suffix in suffixes]


def by_id(titles: list[str]) -> dict:
    return {f"tt{n:05d}": title for n, title in enumerate(titles)}


@pytest.fixture
def joined(monkeypatch) -> list:
    """Capture the DataFrames of candidate pairs produced by the join, before verification."""
    candidate_dfs = []
    original_join = set_similarity._joined
    monkeypatch.setattr(
        set_similarity,
        "_joined",
        lambda members: candidate_dfs.append(original_join(members))
        or candidate_dfs[-1],
    )
    return candidate_dfs


def test_candidates_per_query_stay_flat_and_best_matches_are_exact(spark, joined):
    candidates_per_query = []
    for size in (500, 2000, 8000):
        rng = random.Random(size)
        query_titles, entry_titles = sorted(set(dated(rng, size, 30))), dated(
            rng, size, 30
        )
        matches_df = find_best_matches(
            make_queries_df(spark, query_titles),
            make_entries_df(spark, by_id(entry_titles)),
        )
        slots, expected = np.array([title.split()[-3:] for title in entry_titles]).T, []
        for title in query_titles:
            overlap = 8 + sum(
                slot == word
                for slot, word in zip(slots, title.split()[-3:], strict=True)
            )
            if (jaccard := overlap.max() / (22 - overlap.max())) > 0.7:
                expected.append((title, f"tt{overlap.argmax():05d}", jaccard))
        assert values(matches_df, "query_key", "entry.id", "similarity") == expected
        candidates_per_query.append(
            sum(df.count() for df in joined) / len(query_titles)
        )
        joined.clear()
    assert max(candidates_per_query) <= 1.2 * candidates_per_query[0] < 60


@pytest.mark.parametrize(
    ("limit", "threshold"),
    [(1, Threshold(0.7)), (3, Threshold(0.5, inclusive=True))],
    ids=str,
)
def test_top_matches_equal_brute_force_on_mixed_templates(
    spark, monkeypatch, joined, limit, threshold
):
    monkeypatch.setattr(set_similarity, "_FIRST_SPLIT_COST", 1)
    rng = random.Random(limit)
    other_show = "uno due tre quattro cinque sei sette otto nove dieci undici"

    def generate_titles() -> list[str]:
        templated = (
            dated(rng, 150, 6)
            + dated(rng, 100, 40, show=other_show)
            + dated(rng, 100, 2, 7, "quiz night")
        )
        with_dropped_words = [
            " ".join(word for word in title.split() if rng.random() > 0.15)
            for title in templated[::4]
        ]
        # Sequels contain the base title as a substring, so they score lower against it than word overlap implies.
        sequels = [f"{other_show} {number}" for number in rng.sample(range(99), 25)]
        mixed = [
            *templated,
            *with_dropped_words,
            *sequels,
            *generate_phrases(rng.randrange(99), 60, 12),
        ]
        return [*rng.sample(mixed, len(mixed)), " ".join(reversed(other_show.split()))]

    query_titles = {*generate_titles(), other_show}
    titles_by_id = by_id(generate_titles())
    expected = []
    for title in query_titles:
        closest = sorted(
            (-similarity(title, other), entry_id)
            for entry_id, other in titles_by_id.items()
        )[:limit]
        expected += [
            (title, rank, i)
            for rank, (score, i) in enumerate(closest, 1)
            if threshold.admits(-score)
        ]
    matches_df = find_top_matches(
        make_queries_df(spark, query_titles),
        make_entries_df(spark, titles_by_id),
        threshold,
        limit,
    )
    assert values(matches_df, "query_key", "rank", "entry.id") == sorted(expected)
    assert 4 <= len(joined) <= 12
