"""An exact substring containment join that avoids a cross join.

Substrings are extracted from a haystack only where a needle's prefix (its anchor) occurs, and only at that needle's
length. They are then equi-joined with the full needles. Needles with the same anchor share one row per length,
so the work per haystack is bounded by its own length, regardless of the number of needles or duplicates.

Up to about a million needles, a broadcast bitmap filter prunes positions before the shuffle. Beyond that the filter
saturates, and texts are partitioned by *minimizers* instead (Roberts et al., 2004): the lowest-ranked n-gram in
a needle's prefix, under a fixed ordering. Adjacent haystack positions usually share a minimizer, so the haystack
is shuffled once per minimizer, and its substrings are extracted and compared in the task that holds those needles.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.keyed import (
    lookup,
    bitmap_filter_capacity,
    prefilter_by_bitmap,
    union_all,
)
from reelwright.runtime.staging import materialize

# Length of a needle's anchor prefix, in code points. Shorter needles are anchored on their first code point.
ANCHOR_WIDTH = 8
# Number of buckets for the first code point of short needles, which bounds the size of their lookup table.
_SHORT_ANCHORS = 4096
_MINIMIZER_WIDTH = 3
_PIECES_PER_ANCHOR = ANCHOR_WIDTH - _MINIMIZER_WIDTH + 1
# Target number of texts per task, since each task holds its needles in a hash table.
_TEXTS_PER_TASK = 1 << 20
# A minimizer shared by at most this many texts is never treated as a hot key.
SMALLEST_CROWD = 1 << 12


def _fingerprint_sql(scope: Sequence[str]) -> str:
    """Return SQL hashing a needle to one of 64 bits. OR-ed over needles, it prunes most substrings before a shuffle."""
    return f"shiftleft(1L, hash({', '.join(['needle', *scope])}) & 63)"


def _needle_lengths_by_anchor(
    needles: DataFrame, scope: Sequence[str], anchor_sql: str
) -> DataFrame:
    """Return one row per anchor and needle length, with the combined fingerprints of those needles."""
    return (
        needles.groupBy(
            F.expr(f"{anchor_sql} AS _anchor"), F.expr("length(needle) AS _length")
        )
        .agg(F.expr(f"bit_or({_fingerprint_sql(scope)}) AS _fingerprints"))
        .selectExpr("_anchor", "array(struct(_length, _fingerprints)) AS _shape")
    )


def _anchor(text: str, start: str = "1") -> str:
    return f"xxhash64(substring({text}, {start}, {ANCHOR_WIDTH}))"


def _filter_long_texts(texts: DataFrame, text: str) -> DataFrame:
    return texts.filter(f"length({text}) >= {ANCHOR_WIDTH}")


def _explode_anchor_positions(
    haystacks: DataFrame, first: str = "1", last: str = "length(haystack)"
) -> DataFrame:
    """Return a row per ``_start`` from ``first`` to ``last`` where an ``_anchor`` fits; at least one must fit."""
    starts_sql = f"sequence(greatest({first}, 1), least({last}, length(haystack) - {ANCHOR_WIDTH - 1}))"
    positions = haystacks.selectExpr("*", f"explode({starts_sql}) AS _start")
    return positions.selectExpr("*", f"{_anchor('haystack', '_start')} AS _anchor")


def _find_short_needle_positions(
    needles: DataFrame, haystacks: DataFrame, scope: Sequence[str]
) -> DataFrame:
    short_needles = needles.filter(f"length(needle) BETWEEN 1 AND {ANCHOR_WIDTH - 1}")
    # Safe to broadcast: at most _SHORT_ANCHORS * 7 rows, regardless of the input.
    lengths = F.broadcast(
        _needle_lengths_by_anchor(
            short_needles, scope, f"pmod(ascii(needle), {_SHORT_ANCHORS})"
        )
    )
    positions = haystacks.selectExpr(
        "*", "posexplode(split(haystack, '')) AS (_offset, _letter)"
    ).selectExpr(
        *haystacks.columns,
        "_offset + 1 AS _start",
        f"pmod(ascii(_letter), {_SHORT_ANCHORS}) AS _anchor",
    )
    return positions.join(lengths, "_anchor", "left")


def _find_long_needle_positions(
    needles: DataFrame, places: DataFrame, scope: Sequence[str]
) -> DataFrame:
    long_needles = _filter_long_texts(needles, "needle")
    # Shuffle only the positions where a needle may start, rather than one row per character.
    candidates = prefilter_by_bitmap(
        places,
        long_needles.selectExpr(*scope, f"{_anchor('needle')} AS _anchor"),
        "_anchor",
        scope,
    )
    return lookup(
        candidates,
        _needle_lengths_by_anchor(long_needles, scope, _anchor("needle")),
        ["_anchor"],
    )


def _extract_candidate_substrings(
    places: Sequence[DataFrame], columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    # Drop positions with a null _shape here rather than in an inner join: Spark underestimates
    # the size of exploded rows and might broadcast them.
    return (
        union_all(
            [
                df.selectExpr(*columns, "_start", "inline(coalesce(_shape, array()))")
                for df in places
            ]
        )
        .withColumn("needle", F.expr("substring(haystack, _start, _length)"))
        .filter(f"(_fingerprints & {_fingerprint_sql(scope)}) != 0")
        .selectExpr(*columns, "needle")
    )


def prefiltered_containment_join(
    needles: DataFrame, haystacks: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`containment_join` for needles that fit in a bitmap filter. Few non-matching rows are shuffled."""
    long_positions = _find_long_needle_positions(
        needles,
        _explode_anchor_positions(_filter_long_texts(haystacks, "haystack")),
        scope,
    )
    substrings = _extract_candidate_substrings(
        [_find_short_needle_positions(needles, haystacks, scope), long_positions],
        haystacks.columns,
        scope,
    )
    return lookup(
        substrings,
        needles.selectExpr(*scope, "needle"),
        [*scope, "needle"],
        "left_semi",
    )


def _explode_minimizers(texts: DataFrame, text: str, scope: Sequence[str]) -> DataFrame:
    """Return a row per minimizer of the anchors in ``text``, with its position ``_at`` and partition key ``_route``.

    N-grams whose middle character is their smallest rank first. They are never adjacent, so fewer are selected.
    """
    rank_sql = f"hash(l[at - 1], l[at], l[at + 1]) div 4 + if(l[at] < least(l[at - 1], l[at + 1]), 0, {1 << 30})"
    ranked_sql = f"transform(sequence(1, size(l) - {_MINIMIZER_WIDTH - 1}), at -> shiftleft({rank_sql}, 32) + at)"
    ngrams_sql = f"transform(array(split({text}, '')), l -> {ranked_sql})[0]"
    window_min_sql = (
        f"least({', '.join(f'pieces[start + {n}]' for n in range(_PIECES_PER_ANCHOR))})"
    )
    per_anchor_sql = f"transform(sequence(0, size(pieces) - {_PIECES_PER_ANCHOR}), start -> {window_min_sql})"
    minimizers_sql = (
        f"array_distinct(transform(array({ngrams_sql}), pieces -> {per_anchor_sql})[0])"
    )
    exploded = texts.selectExpr("*", f"explode({minimizers_sql}) AS _min")
    route_sql = f"hash({', '.join(['shiftright(_min, 32)', *scope])}) AS _route"
    return exploded.selectExpr(
        *texts.columns, f"int(_min & {(1 << 31) - 1}) AS _at", route_sql
    )


def _plan_routes(routes: DataFrame) -> tuple[int, list[int]]:
    """Return the partition count and the hot keys that exceed a partition's share (always fewer than that count)."""
    route_counts = materialize(routes.groupBy("_route").count(), "routes")
    num_texts = route_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(num_texts / _TEXTS_PER_TASK),
    )
    return num_partitions, [
        route
        for route, _ in route_counts.filter(
            F.col("count") > max(num_texts / num_partitions, SMALLEST_CROWD)
        ).collect()
    ]


def _copartitioned_join(
    needles: DataFrame, haystacks: DataFrame, scope: Sequence[str], num_partitions: int
) -> DataFrame:
    """Co-partition both sides by ``_route`` and join them. Later steps all key on ``_task``, so need no shuffle."""
    needles, haystacks = (
        df.withColumn("_task", F.pmod("_route", F.lit(num_partitions)))
        .drop("_route")
        .repartitionById(num_partitions, "_task")
        for df in (needles.select(*scope, "needle", "_route"), haystacks)
    )
    # A nullable length would make Spark add a filter to this branch of the needles, forcing a separate shuffle.
    lengths = needles.selectExpr(
        "_task",
        *scope,
        f"{_anchor('needle')} _anchor",
        "zeroifnull(length(needle)) _length",
    )
    positions = _explode_anchor_positions(
        haystacks, f"_at - {_PIECES_PER_ANCHOR - 1}", "_at"
    )
    substrings = positions.join(
        lengths.distinct().hint("shuffle_hash"), ["_task", *scope, "_anchor"]
    )
    substrings = substrings.withColumn(
        "needle", F.expr("substring(haystack, _start, _length)")
    )
    return substrings.join(
        needles.hint("shuffle_hash"), ["_task", *scope, "needle"], "left_semi"
    )


def minimizer_join(
    needles: DataFrame, haystacks: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`containment_join` for any number of needles. Both inputs are scanned several times.

    Short needles, and those whose minimizer is too frequent for one partition, use a separate bitmap-filtered join.
    """
    routed_needles = _explode_minimizers(
        _filter_long_texts(needles, "needle"), f"left(needle, {ANCHOR_WIDTH})", scope
    )
    routed_haystacks = _explode_minimizers(
        _filter_long_texts(haystacks, "haystack"), "haystack", scope
    )
    num_partitions, hot_keys = _plan_routes(
        routed_needles.select("_route").union(routed_haystacks.select("_route"))
    )
    is_hot = F.expr(
        f"_route IN ({', '.join(map(str, hot_keys))})" if hot_keys else "false"
    )

    fallback_needles = union_all(
        [
            needles.filter(f"length(needle) < {ANCHOR_WIDTH}"),
            routed_needles.filter(is_hot),
        ]
    )
    fallback_needles = fallback_needles.select(*scope, "needle")
    hot_positions = _explode_anchor_positions(
        routed_haystacks.filter(is_hot), f"_at - {_PIECES_PER_ANCHOR - 1}", "_at"
    )
    positions = [
        _find_short_needle_positions(needles, haystacks, scope),
        _find_long_needle_positions(fallback_needles, hot_positions, scope),
    ]
    substrings = prefilter_by_bitmap(
        _extract_candidate_substrings(positions, haystacks.columns, scope),
        fallback_needles,
        "needle",
        scope,
    )
    copartitioned_matches = _copartitioned_join(
        routed_needles.filter(~is_hot),
        routed_haystacks.filter(~is_hot),
        scope,
        num_partitions,
    )
    # Use an inner join because the optimizer would push a semi join below the bitmap filter.
    return lookup(
        substrings, fallback_needles.hint("merge"), [*scope, "needle"], "inner"
    ).union(copartitioned_matches.select(*substrings.columns))


def containment_join(
    needles: DataFrame, haystacks: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``haystacks`` to every ``needle`` that its ``haystack`` column contains.

    ``needles`` must be unique by ``scope`` and ``needle``; texts are only compared within a scope. Empty
    and null texts never match. The result may contain duplicate pairs. The needle count determines the join
    strategy, but does not affect which pairs match.
    """
    if needles.count() <= bitmap_filter_capacity():
        return prefiltered_containment_join(needles, haystacks, scope)
    return minimizer_join(
        materialize(needles, "needles"), materialize(haystacks, "haystacks"), scope
    )
