"""Test that the minimizer join is exact and shuffles far less than a join with a saturated prefilter."""

import random

import pytest

from reelwright.operators import containment, keyed
from reelwright.operators.containment import (
    containment_join,
    minimizer_join,
    prefiltered_containment_join,
)
from reelwright.runtime.staging import materialize, create_small_df
from tests.support import measure_shuffle_bytes, session_settings, values
from tests.test_hot_keys import LARGE_TABLES_CONF


@pytest.mark.parametrize(
    "smallest_crowd", [1, 10_000], ids=["with crowded minimizers", "without"]
)
def test_minimizer_join_matches_brute_force(spark, monkeypatch, smallest_crowd):
    monkeypatch.setattr(containment, "SMALLEST_CROWD", smallest_crowd)
    plans = []
    original_plan_routes = containment._plan_routes
    monkeypatch.setattr(
        containment,
        "_plan_routes",
        lambda routes: plans.append(original_plan_routes(routes)) or plans[0],
    )
    rng = random.Random(3)
    texts = [
        ("xxxy"[n % 4], "".join(rng.choices("a🎬% ", [12, 3, 1, 1], k=n % 27)))
        for n in range(600)
    ]
    needles = create_small_df(
        spark, {*texts[:300], ("x", None)}, "scope string, needle string"
    )
    haystacks = create_small_df(
        spark, [*texts[250:], ("x", None)], "scope string, haystack string"
    )
    expected = {
        (s, n, h)
        for s, n in texts[:300]
        for t, h in texts[250:]
        if s == t and n and n in h
    }
    assert {len(needle) for _, needle, _ in expected} >= set(range(1, 25))
    assert (
        set(
            values(
                minimizer_join(needles, haystacks, ["scope"]),
                "scope",
                "needle",
                "haystack",
            )
        )
        == expected
    )
    assert bool(plans[0][1]) == (smallest_crowd == 1)


def test_saturated_prefilter_falls_back_to_minimizers_and_reduces_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "_SIEVE_ROWS", 1)
    rng = random.Random(4)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(5000)
    ]
    stored_titles = [
        " ".join(rng.choices(words, k=rng.randint(3, 7))) for _ in range(3000)
    ]
    query_titles = {" ".join(rng.choices(words, k=3)) for _ in range(2700)} | {
        title[2:14] for title in stored_titles[:300]
    }
    needles = materialize(
        create_small_df(spark, zip(query_titles), "needle string"), "needles"
    )
    haystacks = materialize(
        create_small_df(spark, zip(stored_titles), "haystack string"), "haystacks"
    )
    # On a cluster, copies of a title go to different shuffle files, so compression cannot remove the duplication.
    with session_settings(
        spark, {**LARGE_TABLES_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        result_df = containment_join(needles, haystacks)
        assert 3 * measure_shuffle_bytes(spark, result_df) < measure_shuffle_bytes(
            spark, prefiltered_containment_join(needles, haystacks)
        )
    assert set(values(result_df, "needle", "haystack")) == {
        (a, b) for a in query_titles for b in stored_titles if a in b
    }


def test_empty_inputs_return_no_pairs(spark):
    needles = create_small_df(spark, [], "needle string")
    haystacks = create_small_df(spark, [], "haystack string")
    assert minimizer_join(needles, haystacks).count() == 0
