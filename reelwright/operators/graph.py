"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    extensions = next_paths.selectExpr(
        "node AS root", "struct(root, depth, status) AS ahead"
    )
    extended = lookup(paths.filter("status IS NULL"), extensions, ["root"]).selectExpr(
        "node",
        "coalesce(ahead.root, root) AS root",
        "depth + coalesce(ahead.depth, 0) AS depth",
        "if(ahead IS NULL, 'dangling', ahead.status) AS status",
    )
    return extended.union(paths.filter("status IS NOT NULL"))


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``link`` transitively and return its ``status``, ``root`` and ``depth``.

    The status is 'rooted' if the path ends at a node with no link, 'dangling' if it ends at an unknown id,
    and 'cycle' if it never ends. Uses pointer jumping, so each iteration doubles the path length. Only nodes
    with incoming links are iterated on; leaf nodes, which make up most of a catalog, are joined at the end.
    """
    initial_paths = materialize(links, "links").selectExpr(
        "node",
        "coalesce(link, node) AS root",
        "if(link IS NULL, 0L, 1L) AS depth",
        "if(link IS NULL, 'rooted', NULL) AS status",
    )
    link_targets = (
        initial_paths.filter("status IS NULL").selectExpr("root AS node").distinct()
    )
    paths = lookup(initial_paths, link_targets, ["node"], "left_semi")
    # Each iteration resolves at least one remaining acyclic path, so an unchanged count means only cycles are left.
    unresolved_count, previous_count = None, -1
    while unresolved_count not in (0, previous_count):
        paths = materialize(_extend_paths(paths, paths).hint("rebalance"), "walks")
        unresolved_count, previous_count = (
            paths.filter("status IS NULL").count(),
            unresolved_count,
        )
    return _extend_paths(initial_paths, paths).selectExpr(
        "node",
        "coalesce(status, 'cycle') AS status",
        "if(status IS NULL, NULL, root) AS root",
        "if(status IS NULL, NULL, int(depth)) AS depth",
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the node with the lowest hash among itself and its neighbours."""

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_priority("a"), hash_priority("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))


def with_component(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each value of ``node_col`` with its component id. Isolated nodes keep their own id."""
    joined = lookup(
        rows,
        components.selectExpr(f"node AS `{node_col}`", "component AS _component"),
        [node_col],
    )
    return joined.withColumn(node_col, F.coalesce("_component", node_col)).select(
        *rows.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into a neighbour,
    which roughly halves a chain and collapses a star in one step, so the edge count decreases geometrically.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives)
        edges = _normalize_edges(
            with_component(
                with_component(edges, "a", representatives), "b", representatives
            )
        )
    # Compose the contractions in reverse, smallest first, so the full node set is joined only once.
    components = contractions.pop()
    for representatives in reversed(contractions):
        components = with_component(representatives, "component", components)
    return components
