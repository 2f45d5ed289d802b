import random

from reelwright.operators.graph import connected_components, resolve_roots
from reelwright.runtime.staging import create_small_df
from tests.support import values


def test_resolve_roots_handles_deep_chains_cycles_and_dangling_links(spark):
    chain = [(f"c{n}", f"c{n - 1}" if n else None) for n in range(70)]
    invalid_links = [
        ("self", "self"),
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r1"),
        ("tail", "r1"),
        ("d1", "gone"),
        ("d2", "d1"),
    ]
    resolved_df = resolve_roots(
        create_small_df(spark, chain + invalid_links, "node string, link string")
    )
    assert values(resolved_df, "node", "status", "root", "depth") == sorted(
        [(f"c{n}", "rooted", "c0", n) for n in range(70)]
        + [(node, "cycle", None, None) for node in ("self", "r1", "r2", "r3", "tail")]
        + [("d1", "dangling", "gone", 1), ("d2", "dangling", "gone", 2)]
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(200)
    ]
    edges += [tuple(f"n{n}" for n in rng.sample(range(200), 2)) for _ in range(110)]
    expected = set()
    for edge in edges:
        overlapping = {group for group in expected if group & set(edge)}
        expected = expected - overlapping | {frozenset(edge).union(*overlapping)}

    degenerate_edges = [("loop", "loop"), ("hub", None), edges[0], edges[0][::-1]]
    nodes_by_component = {}
    for node, component in connected_components(
        create_small_df(spark, edges + degenerate_edges, "a string, b string")
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == expected
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
