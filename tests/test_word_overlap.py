from itertools import product

from reelwright.functions.similarity import Threshold
from reelwright.operators.word_overlap import build_signatures
from reelwright.runtime.staging import create_small_df
from tests.support import (
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    session_settings,
    values,
)

TITLES_SCHEMA = "content_type string, is_query boolean, key string, words array<string>, entry struct<id: string>"


def test_index_title_emits_each_subset_once_and_matches_queries_of_every_size(spark):
    keys = [
        "abcdefghij"[start : start + size]
        for start, size in product(range(3), range(1, 9))
    ]
    rows = [
        ("movie", is_query, key, list(key), {"id": key})
        for is_query, key in product((True, False), keys)
    ]
    signatures = build_signatures(
        create_small_df(spark, rows, TITLES_SCHEMA), Threshold(0.6)
    )
    expected = {
        (a, b)
        for a, b in product(keys, keys)
        if len(set(a) & set(b)) / len(set(a + b)) > 0.6
    }
    assert {
        (row.query_key, row.entry_key) for row in signatures.pairs().collect()
    } == expected
    # A six-word title has 15 subsets of size four, 6 of size five and 1 of size six.
    assert signatures.offered.filter("entry_key = 'abcdef'").count() == 22


def test_unmatched_signatures_are_pruned_before_join(spark):
    titles_df = spark.range(4000).selectExpr(
        "'movie' AS content_type",
        "id % 2 = 0 AS is_query",
        "string(id) AS key",
        "transform(sequence(1, 6), n -> md5(if(id < 20, id div 2, id) || ' ' || n)) AS words",
        "struct(string(id) AS id) AS entry",
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        signatures = build_signatures(titles_df, Threshold())
        pairs_df = signatures.pairs(first=1)
        assert set(values(pairs_df, "query_key", "entry_key")) == {
            (str(n), str(n + 1)) for n in range(0, 20, 2)
        }
        assert (
            measure_shuffle_bytes(spark, pairs_df)
            < measure_shuffle_bytes(spark, signatures.asked.repartition("signature"))
            / 5
        )
