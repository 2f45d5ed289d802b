import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelwright.llm import simhash
from reelwright.llm.golay import generate_lsh_keys, nearby_codewords
from reelwright.llm.queries import near_duplicate_groups
from reelwright.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicates,
)
from reelwright.runtime.staging import create_small_df
from tests.llm.support import (
    count_rows,
    documents,
    make_edge_case_rows,
    capture_staged_plans,
    stored,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
        if a < b
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = components(fingerprints, brute_force_pairs(fingerprints))
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    return [
        (
            row_id,
            fingerprint,
            min(ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for (row_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]


def test_segment_maps_to_one_or_six_codewords():
    keys = nearby_codewords(np.arange(1 << 11))
    assert Counter((keys >= 0).sum(axis=1).tolist()) == {1: 1 + 23 + 253, 6: 1771}


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_an_lsh_key(seed):
    bits = np.append(np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0))
    error_masks = np.unique(bits[:, None, None] | bits[:, None] | bits).view(np.int64)
    fingerprint = np.random.default_rng(seed).integers(-(2**63), 2**63, 1)
    keys, source_indices = generate_lsh_keys(fingerprint ^ error_masks)
    assert (
        len(
            set(
                source_indices[
                    np.isin(keys, generate_lsh_keys(fingerprint)[0])
                ].tolist()
            )
        )
        == len(error_masks)
        == 43745
    )


@pytest.mark.parametrize(("bucket_limit", "distance"), [(64, 3), (1, 3), (8, 1)])
def test_oversized_buckets_preserve_connected_components(spark, bucket_limit, distance):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)] + [2**63 + 12345] * 40
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(2500)
    }
    signed = [value - 2**64 * (value >= 2**63) for value in fingerprints]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    edges = [
        tuple(row)
        for row in find_fingerprint_edges(
            fingerprints_df, distance, bucket_limit
        ).collect()
    ]
    expected = components(signed, brute_force_pairs(signed, distance))
    assert (
        components(signed, edges) == expected
        and 100 < len(set(expected.values())) < len(signed) - 50
    )


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), (11, "Two Words"), (12, "two\twords")], []],
    ids=["odd", "empty"],
)
def test_matches_brute_force(spark, rows):
    docs = documents(spark, rows)
    expected = brute_force_dedup(rows)
    actual = near_duplicates(docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        (doc_id,)
        for doc_id in ([1, 4, 5, None, -6, 7, 9, 10, 2**62, 11] if rows else [])
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(stored(sample_dir, "documents", "doc_id", "text"))
    assert count_rows(near_duplicate_groups(spark, sample_dir), "*") == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_lsh_keys_are_not_broadcast_for_small_input(spark, monkeypatch):
    plans = capture_staged_plans(monkeypatch, simhash)
    edges_df = find_fingerprint_edges(
        create_small_df(spark, [(0,), (7,), (-1,)], "fingerprint long")
    )
    assert {tuple(edge) for edge in edges_df.collect()} == {(0, 7)}
    assert "Broadcast" not in plans["fuzzy-buckets"]


def test_group_representatives_are_not_broadcast(spark):
    groups_df = near_duplicates(
        documents(spark, [(1, "one text"), (2, "one text"), (3, "quite another")])
    )
    assert sorted((row.doc_id, row.component_id) for row in groups_df.collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert "Broadcast" not in groups_df._jdf.queryExecution().executedPlan().toString()
