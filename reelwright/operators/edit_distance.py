"""Fuzzy-match titles within an edit distance of two code points, without a cross join.

Two edits affect at most two of a title's five segments, so the other three appear unchanged, though possibly
shifted, in the misspelled title. Those three cover more than half of the title and form the blocking key (signature).
Edit distance is computed only for the few pairs that share one. For hot signatures, such as those of a
franchise's numbered sequels, the remaining text must also match after deleting up to two code points.

Each title has dozens of signatures, so they are shuffled with only the title's hash, once across all content types.
The texts are joined back for candidate pairs; hash collisions go through the same distance check as any other pair.
"""

from functools import partial
from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.keyed import aggregate_by, lookup, repartition_evenly
from reelwright.operators.title_search import ENTRY_TITLE, QUERY
from reelwright.runtime.staging import run_concurrently, materialize

MAX_DISTANCE = 2
_NUM_SEGMENTS = 5
# A signature shared by more than this many index titles is treated as a hot key.
_MAX_BUCKET_SIZE = 32


def _enumerate_edit_layouts(
    length_changes: tuple[int, ...],
) -> list[tuple[int, int, int, int]]:
    """List every pair of edited segments, with each segment's length change in code points."""
    layouts = set()
    for (first, second), deltas in product(
        combinations(range(_NUM_SEGMENTS), 2), product(length_changes, repeat=2)
    ):
        # Adjacent segments have no text between them, so only their combined length change matters.
        layouts.add(
            (first, second, *((sum(deltas), 0) if second == first + 1 else deltas))
        )
    return sorted(layouts)


def _with_signatures(
    titles: DataFrame, key: str, length_changes: tuple[int, ...]
) -> DataFrame:
    """Explode each title into one row per layout, with a ``signature`` of the three segments assumed unedited.

    ``rest`` is the text from the first edited segment to the end of the second. ``<key>_hash`` identifies the title.
    """
    layouts_sql = ", ".join(
        f"struct{layout}" for layout in _enumerate_edit_layouts(length_changes)
    )
    original_length = f"(length({key}) - first_gain - second_gain)"

    def build_boundary_sql(segment: str, shift: str = "0") -> str:
        return f"(int(({segment}) * {original_length} div {_NUM_SEGMENTS}) + {shift})"

    boundaries = [
        "0",
        build_boundary_sql("first"),
        build_boundary_sql("first + 1", "first_gain"),
        build_boundary_sql("second", "first_gain"),
        build_boundary_sql("second + 1", "first_gain + second_gain"),
        f"length({key})",
    ]
    prefix, _, middle, _, suffix = (
        f"substring({key}, {start} + 1, {end} - {start})"
        for start, end in pairwise(boundaries)
    )
    return titles.selectExpr(
        "*", f"inline(array({layouts_sql})) AS (first, second, first_gain, second_gain)"
    ).selectExpr(
        f"hash({key}) AS {key}_hash",
        f"xxhash64({original_length}, first, second, {prefix}, {middle}, {suffix}) AS signature",
        f"substring({key}, {boundaries[1]} + 1, {boundaries[4]} - {boundaries[1]}) AS rest",
    )


def _split_hot_signatures(
    signatures: DataFrame, hot_signatures: DataFrame
) -> DataFrame:
    """Split each hot signature by the variants of ``rest`` with up to two code points deleted.

    Two texts within an edit distance of two always share such a deletion variant.
    """
    deletion_variants_sql = """array_distinct(flatten(transform(sequence(1, length(rest) + 1), i ->
        transform(sequence(i, length(rest) + 1), j -> overlay(overlay(rest, '', i, 1), '', j, 1)))))"""
    return (
        lookup(signatures, hot_signatures, ["signature"])
        .selectExpr(
            "*",
            f"explode(if(count IS NULL, array(''), {deletion_variants_sql})) AS remainder",
        )
        .withColumn("signature", F.xxhash64("signature", "remainder"))
        .drop("count", "remainder")
    )


def find_titles_within_distance(
    queries: DataFrame, entries: DataFrame, max_bucket_size: int = _MAX_BUCKET_SIZE
) -> DataFrame:
    """Join each query to the index titles within an edit ``distance`` of two.

    Each row also includes the ``entry_key``, that title's first ``entry`` and its entry count as ``entries``.
    """
    index_titles = aggregate_by(
        entries,
        ENTRY_TITLE,
        F.min("entry").alias("entry"),
        F.count("*").alias("entries"),
    )
    query_titles = queries.groupBy("query_key").agg(
        F.collect_set("content_type").alias("asked_types")
    )
    index_titles, query_titles = run_concurrently(
        queries.sparkSession,
        partial(materialize, index_titles, "index-titles"),
        partial(materialize, repartition_evenly(query_titles), "asked-titles"),
    )
    query_signatures = _with_signatures(query_titles, "query_key", (-1, 0, 1))
    index_signatures = _with_signatures(
        repartition_evenly(index_titles.select("entry_key")), "entry_key", (0,)
    )
    hot_signatures = materialize(
        index_signatures.groupBy("signature")
        .count()
        .filter(f"count > {max_bucket_size}"),
        "crowded-signatures",
    )
    if not hot_signatures.isEmpty():
        query_signatures = _split_hot_signatures(query_signatures, hot_signatures)
        index_signatures = _split_hot_signatures(index_signatures, hot_signatures)
    # Force a sort-merge join: both sides are exploded, so their size estimates are too unreliable for a broadcast.
    candidates = (
        query_signatures.join(index_signatures.hint("merge"), "signature")
        .select("query_key_hash", "entry_key_hash")
        .distinct()
    )
    for key, titles in (("query_key", query_titles), ("entry_key", index_titles)):
        candidates = lookup(
            candidates,
            titles.withColumn(f"{key}_hash", F.hash(key)).hint("merge"),
            [f"{key}_hash"],
            "inner",
        )
    distance = F.levenshtein("query_key", "entry_key", MAX_DISTANCE).alias("distance")
    pairs = candidates.filter("array_contains(asked_types, content_type)")
    return pairs.select(*QUERY, "entry_key", "entry", "entries", distance).filter(
        "distance >= 0"
    )


def find_nearest_titles(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each query's nearest ``entry``, its ``distance``, and the number of entries ``tied`` at that distance."""
    distance_stats = (
        find_titles_within_distance(queries, entries)
        .groupBy(*QUERY, "distance")
        .agg(F.min("entry").alias("entry"), F.sum("entries").alias("tied"))
    )
    nearest = distance_stats.groupBy(*QUERY).agg(
        F.min(F.struct("distance", "entry", "tied")).alias("nearest")
    )
    return nearest.select(*QUERY, "nearest.*")
