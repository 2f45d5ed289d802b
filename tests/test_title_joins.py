"""Compare blocked title joins with brute-force results on synthetic titles designed to collide."""

import math
import random
from itertools import zip_longest

import pytest

from reelwright.functions.similarity import Threshold
from reelwright.learning.title_candidates import generate_candidate_pairs
from reelwright.learning.title_matcher import build_candidate_features
from reelwright.operators import assignment
from reelwright.operators.assignment import assign_one_to_one
from reelwright.operators.containment import containment_join
from reelwright.operators.edit_distance import find_titles_within_distance
from reelwright.operators.title_index import store_index
from reelwright.operators.title_search import (
    find_best_matches,
    build_searchable_entries,
    find_similar_titles,
    find_top_matches,
)
from reelwright.queries import search, search_sql
from reelwright.runtime.staging import create_small_df
from tests.support import measure_rows_scanned, query_rows, table, values

VOCABULARY = "the of 2 a ash ashes king kingdom night river glass stone wind été 🎬🎬🎬 fox owl elm oak ivy".split()


def similarity(left: str, right: str) -> float:
    if left in right or right in left:
        return 1.0 if left == right else 0.8
    a, b = (
        {word for word in title.split() if len(word) > 2} for title in (left, right)
    )
    return len(a & b) / max(len(a | b), 1)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right, start=1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (a != b),
                )
            )
    return costs[-1]


def greedy_assignment(pairs: list[tuple]) -> dict:
    """Assign (similarity, id, title) candidates by descending similarity, using each title and ID at most once."""
    assigned, used_ids = {}, set()
    for score, entry_id, title in sorted(pairs, key=lambda pair: (-pair[0], *pair[1:])):
        if title not in assigned and entry_id not in used_ids:
            assigned[title] = entry_id, score
            used_ids.add(entry_id)
    return assigned


def generate_phrases(seed: int, count: int, longest: int = 16) -> list[str]:
    rng = random.Random(seed)
    sizes = [rng.randint(1, longest) for _ in range(count)]
    return [" ".join(rng.sample(VOCABULARY[: size + 4], size)) for size in sizes]


def make_queries_df(spark, titles):
    return create_small_df(
        spark,
        [("movie", title) for title in titles],
        "content_type string, query_key string",
    )


def make_entries_df(spark, titles_by_id: dict):
    rows = [
        {"id": entry_id, "type": "movie", "primary_title": title}
        for entry_id, title in titles_by_id.items()
    ]
    non_movie_rows = [
        {**row, "id": "x" + row["id"], "type": kind}
        for row, kind in zip(rows, ["tvSeries", None], strict=False)
    ]
    blank_rows = [
        {"id": "blank", "type": "movie", "primary_title": " "},
        {"id": "untitled", "type": "movie"},
    ]
    return build_searchable_entries(
        table(spark, "title_index", rows + non_movie_rows + blank_rows)
    )


def numbered(titles: list[str]) -> dict:
    return {f"tt{number}": title for number, title in enumerate(titles)}


def test_containment_join_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [
        (rng.choice("xy"), "".join(rng.choices("a🎬% ", [9, 3, 1, 1], k=n % 22)))
        for n in range(400)
    ]
    needles_df = create_small_df(
        spark, {*texts[:200], ("x", None)}, "scope string, needle string"
    )
    haystacks_df = create_small_df(
        spark, [*texts[150:], ("x", None)], "scope string, haystack string"
    )
    expected = {
        (s, n, h)
        for s, n in texts[:200]
        for t, h in texts[150:]
        if s == t and n and n in h
    }
    assert {len(needle) for _, needle, _ in expected} >= set(range(1, 20))
    assert (
        set(
            values(
                containment_join(needles_df, haystacks_df, ["scope"]),
                "scope",
                "needle",
                "haystack",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "threshold",
    [
        Threshold(0.0),
        Threshold(0.6, inclusive=True),
        Threshold(0.7),
        Threshold(0.8),
        Threshold(1.0, inclusive=True),
    ],
    ids=str,
)
def test_similar_titles_match_brute_force(spark, threshold):
    queries = generate_phrases(1, 150)
    entries = generate_phrases(2, 150)
    expected = {
        (q, e, similarity(q, e))
        for q in queries
        for e in entries
        if threshold.admits(similarity(q, e))
    }
    matches_df = find_similar_titles(
        make_queries_df(spark, [*queries, "", None]),
        make_entries_df(spark, numbered(entries)),
        threshold,
    )
    assert (
        set(values(matches_df.distinct(), "query_key", "entry_key", "similarity"))
        == expected
    )


@pytest.mark.parametrize(("limit", "longest"), [(1, 10), (3, 10), (2, 16)])
def test_top_matches_equal_brute_force(spark, limit, longest):
    queries = set(generate_phrases(4, 120, longest))
    entries = numbered(generate_phrases(5, 500, longest))
    expected = []
    for title in queries:
        top_matches = sorted(
            (-similarity(title, candidate), entry_id)
            for entry_id, candidate in entries.items()
        )[:limit]
        expected += [
            (title, rank, entry_id)
            for rank, (score, entry_id) in enumerate(top_matches, 1)
            if -score >= 0.6
        ]
    matches_df = find_top_matches(
        make_queries_df(spark, queries),
        make_entries_df(spark, entries),
        Threshold(0.6, inclusive=True),
        limit,
    )
    assert values(matches_df, "query_key", "rank", "entry.id") == sorted(expected)


def test_substring_match_does_not_mask_word_overlap_match(spark):
    entries = {"tt1": "night river", "tt2": "night river 3", "tt3": "night river 2"}
    matches_df = find_best_matches(
        make_queries_df(spark, ["night river 2"]), make_entries_df(spark, entries)
    )
    assert values(matches_df, "entry.id", "similarity") == [("tt2", 1.0)]


TITLE_GENERATORS = {
    "dated": lambda side, n: f"evening news {side}{n // 10_000} {n // 100 % 100:02d} {n % 100:02d}",
    "numbered": lambda side, n: f"one two three four five {side}{n:05d}",
    "long": lambda side, n: f"uno due tre quattro cinque sei sette otto nove {side}{n:05d}",
}


def family(name: str, size: int) -> tuple[list[str], dict]:
    """Return `size` query titles and `size` index titles keyed by ID, where every query matches every entry."""
    return [TITLE_GENERATORS[name]("q", n) for n in range(size)], {
        f"tt{n:05d}": TITLE_GENERATORS[name]("e", n) for n in range(size)
    }


@pytest.mark.parametrize("best", [1, 2, 5])
@pytest.mark.parametrize("name", TITLE_GENERATORS)
def test_near_duplicate_titles_do_not_produce_cartesian_product(spark, name, best):
    queries, entries = family(name, 20_000)
    pairs_df = find_similar_titles(
        make_queries_df(spark, queries), make_entries_df(spark, entries), best=best
    )
    assert values(pairs_df.groupBy("entry.id").count(), "id", "count") == [
        (f"tt{n:05d}", 20_000) for n in range(best)
    ]


@pytest.mark.parametrize(
    "title", ["night river", "uno due tre quattro cinque sei sette otto nove"]
)
@pytest.mark.parametrize("sequels", [3, 40])
def test_reordered_titles_outrank_any_number_of_substring_matches(
    spark, title, sequels
):
    reordered = " ".join(reversed(title.split()))
    entries = {f"tt{n:02d}": f"{title} {n}" for n in range(sequels)} | {
        "tt98": reordered,
        "tt99": f"{reordered} 2",
    }
    matches_df = find_top_matches(
        make_queries_df(spark, [title]),
        make_entries_df(spark, entries),
        Threshold(),
        limit=3,
    )
    assert values(matches_df, "rank", "entry.id", "similarity") == [
        (1, "tt98", 1.0),
        (2, "tt99", 1.0),
        (3, "tt00", 0.8),
    ]


def test_stop_at_equal_finds_substrings_starting_mid_word(spark):
    entries = {f"tt{n}": f"supernatural{n:03d}" for n in range(100)} | {
        "tt": "stone glass",
        "tt999": "glass stone",
    }
    queries_df = make_queries_df(
        spark, ["glass stone", *(f"natural{n:03d}" for n in range(100))]
    )
    matches_df = find_best_matches(
        queries_df, make_entries_df(spark, entries), stop_at_equal=True
    )
    expected = [
        ("glass stone", "tt999", 1.0),
        *((f"natural{n:03d}", f"tt{n}", 0.8) for n in range(100)),
    ]
    assert values(matches_df, "query_key", "entry.id", "similarity") == expected


def test_stored_index_candidates_include_every_match(spark, tmp_path):
    entries = numbered([*generate_phrases(2, 300), "s", "supernatural"])
    index = store_index(make_entries_df(spark, entries), Threshold(), str(tmp_path))
    for title in [*generate_phrases(1, 5), "natural", "k"]:
        expected = {
            entry_id
            for entry_id, candidate in entries.items()
            if similarity(title, candidate) > 0.7
        }
        assert expected and expected <= set(
            values(index.around(make_queries_df(spark, [title])), "entry.id")
        )


def test_single_query_scans_small_fraction_of_stored_index(spark, tmp_path):
    entries_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'movie' AS content_type",
        "left(md5(string(id)), 12) AS entry_key",
        "struct(string(id) AS id) AS entry",
    )
    candidates_df = store_index(entries_df, Threshold(), str(tmp_path)).around(
        make_queries_df(spark, [entries_df.first().entry_key])
    )
    assert values(candidates_df, "entry.id") == ["0"]
    assert (
        measure_rows_scanned(spark, candidates_df)
        < spark.read.parquet(*candidates_df.inputFiles()).count() / 3
    )


def test_learned_matcher_limits_near_duplicate_candidates(spark):
    queries, entries = family("numbered", 2000)
    index_df = table(
        spark,
        "title_index",
        [{"id": i, "type": "movie", "primary_title": t} for i, t in entries.items()],
    )
    counts_df = (
        build_candidate_features(make_queries_df(spark, queries), index_df)
        .groupBy("query_key", "rivals")
        .count()
    )
    counts, log_total_candidates = zip(
        *values(counts_df, "count", "rivals"), strict=True
    )
    assert len(counts) == 2000 and counts[-1] <= 3
    assert log_total_candidates == pytest.approx([math.log(2000)] * 2000)


def test_learned_matcher_keeps_one_candidate_per_distinct_feature_set(spark):
    entries = {
        f"tt{n:05d}": f"evening news {n // 100:02d} {n % 100:02d}" for n in range(2000)
    }
    entries["tt09999"] = "evening news 2"
    queries = ["evening news 12 34 hd", "evening news"]
    expected = set()
    for title in queries:
        rule_match_id, id_by_features = (
            min(entries, key=lambda i: (-similarity(title, entries[i]), i)),
            {},
        )
        for entry_id, candidate in entries.items():
            a, b = set(title.split()), set(candidate.split())
            overlap_features = (
                similarity(title, candidate),
                title in candidate,
                candidate in title,
                len(a & b) / len(a | b),
            )
            id_by_features.setdefault(
                (
                    overlap_features,
                    len(candidate),
                    edit_distance(title, candidate) <= 2,
                    entry_id == rule_match_id,
                ),
                entry_id,
            )
        expected |= {(title, entry_id) for entry_id in id_by_features.values()}
    index_df = table(
        spark,
        "title_index",
        [{"id": i, "type": "movie", "primary_title": t} for i, t in entries.items()],
    )
    actual = values(
        build_candidate_features(make_queries_df(spark, queries), index_df),
        "query_key",
        "id",
    )
    assert (queries[0], "tt01234") in actual and (queries[1], "tt09999") in actual
    assert actual == sorted(expected)


def test_dated_titles_keep_first_two_candidates_per_equivalence_class(spark):
    entries = {
        f"tt{n:05d}": f"evening news {n // 400:02d} {n // 20 % 20:02d} {n % 20:02d} of"
        for n in range(1200)
    }
    queries = [
        *random.Random(1).sample(sorted(entries.values()), 12),
        entries["tt00000"],
        "news evening 07",
    ]
    expected = []
    for title in queries:
        ids_by_class = {}
        for entry_id, candidate in entries.items():
            overlap = len(set(title.split()) & set(candidate.split()))
            is_near = edit_distance(title, candidate) <= 2
            ids_by_class.setdefault(
                (overlap, len(set(candidate.split())), title == candidate, is_near), []
            ).append(entry_id)
        expected += [
            (title, entry_id, 1200)
            for entry_ids in ids_by_class.values()
            for entry_id in entry_ids[:2]
        ]
    pairs_df = generate_candidate_pairs(
        make_queries_df(spark, queries), make_entries_df(spark, entries)
    )
    assert values(pairs_df, "query_key", "id", "candidates") == sorted(expected)


@pytest.mark.parametrize("crowd", [0, 1, 1000])
def test_finds_titles_within_two_edits(spark, crowd):
    rng = random.Random(6)
    entries = {"".join(rng.choices("abé🎬", k=rng.randint(1, 24))) for _ in range(120)}
    queries = set()
    for title in sorted(entries) * 3:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(title))
            title = (
                title[:pos]
                + rng.choice(["", "a", "🎬"])
                + title[pos + rng.randint(0, 1) :]
            )
        queries.add(title)
    candidate_pairs = [
        (q, e) for q in queries for e in entries if abs(len(q) - len(e)) <= 2
    ]
    expected = sorted(
        (q, e, distance)
        for q, e in candidate_pairs
        if (distance := edit_distance(q, e)) <= 2
    )
    matches_df = find_titles_within_distance(
        make_queries_df(spark, queries),
        make_entries_df(spark, numbered(sorted(entries))),
        crowd,
    )
    assert values(matches_df, "query_key", "entry_key", "distance") == expected


def test_edit_distance_join_matches_brute_force_for_numbered_sequels(spark):
    rng = random.Random(9)
    query_suffixes, entry_suffixes = (
        [str(number) for number in rng.sample(range(5000), 150)] for _ in range(2)
    )
    distances = {
        (f"long saga {q}", f"long saga {e}"): edit_distance(q, e)
        for q in query_suffixes
        for e in entry_suffixes
    }
    matches_df = find_titles_within_distance(
        make_queries_df(spark, {query for query, _ in distances}),
        make_entries_df(spark, numbered(sorted({entry for _, entry in distances}))),
    )
    expected = sorted(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )
    assert values(matches_df, "query_key", "entry_key", "distance") == expected


def test_assignment_matches_greedy_reference(spark):
    queries = set(generate_phrases(7, 25, longest=5))
    entries = numbered(generate_phrases(8, 30, longest=5))
    pairs = [
        (similarity(q, e), i, q)
        for q in queries
        for i, e in entries.items()
        if similarity(q, e) > 0.7
    ]
    expected = greedy_assignment(pairs)
    assigned_df = assign_one_to_one(
        make_queries_df(spark, queries), make_entries_df(spark, entries)
    )
    assert values(assigned_df, "query_key", "match_id", "similarity") == sorted(
        (title, *expected.get(title, (None, None))) for title in queries
    )


def test_assignment_preserves_order_when_large_group_is_split_into_ranges(spark):
    queries = [f"stock {number:04d}" for number in range(900)]
    entries = {f"tt{number:04d}": "stock" for number in range(700)}
    assigned_df = assign_one_to_one(
        make_queries_df(spark, queries), make_entries_df(spark, entries)
    )
    assert values(assigned_df, "query_key", "match_id") == list(
        zip_longest(queries, entries)
    )


def test_large_near_duplicate_groups_are_assigned_within_three_passes(
    spark, monkeypatch
):
    queries, entries, expected = [], {}, []
    for name in TITLE_GENERATORS:
        group_queries, group_entries = family(name, 2000)
        queries += group_queries
        entries |= {
            f"{entry_id}{name}": title
            for entry_id, title in list(group_entries.items())[:1900]
        }
        expected += zip_longest(
            group_queries, (f"tt{n:05d}{name}" for n in range(1900))
        )
    passes = []
    original_fn = assignment._settled_pairs
    monkeypatch.setattr(
        assignment, "_settled_pairs", lambda *dfs: passes.append(1) or original_fn(*dfs)
    )
    assigned_df = assign_one_to_one(
        make_queries_df(spark, queries), make_entries_df(spark, entries)
    )
    assert (
        values(assigned_df, "query_key", "match_id") == sorted(expected)
        and len(passes) <= 3
    )


def test_assignment_resolves_dependency_chain_within_one_task(spark, monkeypatch):
    queries = [f"w{n:03d} w{n + 1:03d}" for n in range(60)]
    entries = {f"tt{n:03d}": f"w{n:03d}" for n in range(61)}
    passes = []
    original_fn = assignment._settled_pairs
    monkeypatch.setattr(
        assignment, "_settled_pairs", lambda *dfs: passes.append(1) or original_fn(*dfs)
    )
    assigned_df = assign_one_to_one(
        make_queries_df(spark, queries), make_entries_df(spark, entries)
    )
    assert (
        values(assigned_df, "query_key", "match_id")
        == list(zip(queries, entries, strict=False))
        and len(passes) == 3
    )


def test_assignment_matches_greedy_reference_on_sample_data(spark, sample_dir):
    matches = query_rows(
        sample_dir, search_sql.ranked_matches_sql(search_sql.MOVIE_OR_SERIES_TITLES)
    )
    expected = greedy_assignment(
        [
            (row["similarity"], row["id"], (row["key"], row["content_type"]))
            for row in matches
        ]
    )
    rows = search.one_to_one_title_assignment(spark, sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) > len(expected)
    assert {row[:2]: row[2:] for row in rows if row.match_id} == expected
