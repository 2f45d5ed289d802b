"""Search the metadata index by title.

Queries are DataFrames with ``content_type`` and ``query_key``, a title normalized by
:func:`~reelwright.functions.text.title_key`, and may contain duplicates. Both sides are deduplicated by
title first, so even a generic title shared by a third of all rows is compared only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import link_id
from reelwright.functions.listings import listing_content_type
from reelwright.functions.scoring import map_content_type
from reelwright.functions.similarity import (
    CONTAINMENT_SIMILARITY,
    MIN_SEARCH_WORD_LENGTH,
    Threshold,
    key_similarity,
    jaccard_similarity,
)
from reelwright.functions.text import is_present, title_key, words
from reelwright.operators.containment import containment_join
from reelwright.operators.keyed import (
    aggregate_by,
    first_per_key,
    lookup,
    repartition_evenly,
    top_per_key,
    union_all,
)
from reelwright.operators.word_overlap import build_long_title_join, build_signatures
from reelwright.runtime.staging import run_concurrently, run_in_background, materialize
from reelwright.settings import TitleKinds

QUERY = ["content_type", "query_key"]
ENTRY_TITLE = ["content_type", "entry_key"]
# Extra candidates to fetch per query from each signature group, in case some of them are containment matches.
_SPARE = 4


def build_english_title_queries(catalog: DataFrame) -> DataFrame:
    """Filter to listings with an English title and add the ``content_type`` and ``query_key`` columns."""
    listings = catalog.filter(is_present("title_en"))
    return listings.select(
        "*", listing_content_type(), title_key("title_en").alias("query_key")
    )


def with_known_id(listings: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``known_id``: the id from the listing's IMDb URL if it has an exact match in the index, otherwise null."""
    linked = listings.withColumn(
        "linked_id", F.concat(F.lit("tt"), link_id("imdb_url"))
    )
    return lookup(
        linked, index.selectExpr("id AS linked_id", "id AS known_id"), ["linked_id"]
    ).drop("linked_id")


def build_searchable_entries(
    index: DataFrame, type_mapping: TitleKinds = TitleKinds()
) -> DataFrame:
    """Return ``content_type``, ``entry_key`` and the ``entry`` struct for each movie or series with a title."""
    entries = index.select(
        map_content_type("type", type_mapping).alias("content_type"),
        title_key("primary_title").alias("entry_key"),
        F.struct("id", "primary_title", "type", "start_year").alias("entry"),
    )
    return entries.filter("content_type IS NOT NULL AND entry_key != ''")


def _stage_distinct_titles(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Materialize the distinct titles of both sides with their words, query flag (``asked``) and first ``entry``."""
    sides = [
        entries.selectExpr(
            "content_type", "false AS asked", "entry_key AS key", "entry"
        ),
        queries.filter("query_key != ''").selectExpr(
            "content_type", "true AS asked", "query_key AS key"
        ),
    ]
    agg_exprs = F.max("asked").alias("asked"), F.min("entry").alias("entry")
    titles = repartition_evenly(
        aggregate_by(union_all(sides), ["content_type", "key"], *agg_exprs)
    )
    return materialize(
        titles.withColumn("words", F.sort_array(words("key", MIN_SEARCH_WORD_LENGTH))),
        "titles",
    )


def _build_join_sides(titles: DataFrame, query_filter: str = "asked") -> DataFrame:
    """Return one row per index title, plus one flagged ``is_query`` per title that satisfies ``query_filter``."""
    exploded = titles.selectExpr("*", "explode(array(true, false)) AS is_query")
    return exploded.filter(f"if(is_query, {query_filter}, entry IS NOT NULL)")


def _find_containment_pairs(
    titles: DataFrame, precomputed: DataFrame | None = None
) -> DataFrame:
    """Pair queries and index titles where one is a substring of the other, checking both directions in one pass.

    If ``precomputed`` pairs are provided for these titles or a superset, filter those instead.
    """
    if precomputed is not None:
        return _filter_pairs_by_sides(precomputed, titles)
    needles = titles.selectExpr(
        "content_type", "NOT is_query AS in_query", "key AS needle"
    )
    haystacks = titles.selectExpr(
        "content_type", "is_query AS in_query", "key AS haystack"
    )
    return containment_join(
        needles, haystacks, ["content_type", "in_query"]
    ).selectExpr(
        "content_type",
        "if(in_query, haystack, needle) AS query_key",
        "if(in_query, needle, haystack) AS entry_key",
    )


def _filter_pairs_by_sides(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """Keep the pairs whose query and index title both appear in ``sides``."""
    for join_keys, predicate in ((QUERY, "is_query"), (ENTRY_TITLE, "NOT is_query")):
        pairs = lookup(
            pairs,
            sides.filter(predicate).select("content_type", "key").toDF(*join_keys),
            join_keys,
            "left_semi",
        )
    return pairs


def _word_ratio() -> Column:
    return jaccard_similarity(
        words("query_key", MIN_SEARCH_WORD_LENGTH),
        words("entry_key", MIN_SEARCH_WORD_LENGTH),
    )


def _score_and_filter_pairs(
    pairs: DataFrame, titles: DataFrame, threshold: Threshold
) -> DataFrame:
    index_titles = titles.filter("entry IS NOT NULL").selectExpr(
        "content_type", "key AS entry_key", "entry"
    )
    similarity = F.when(F.isnotnull("entry"), key_similarity("query_key", "entry_key"))
    scored = lookup(
        pairs.select(*QUERY, "entry_key"), index_titles, ENTRY_TITLE
    ).withColumn("similarity", similarity)
    return scored.filter(threshold.admits(F.col("similarity")))


def _find_overlap_pairs(sides: DataFrame, threshold: Threshold) -> DataFrame:
    join, sets = build_long_title_join(sides, threshold)
    return (
        build_signatures(sides, threshold)
        .pairs()
        .drop("rank")
        .union(join.all_pairs(sets))
    )


def _find_top_candidate_pairs(
    sides: DataFrame, threshold: Threshold, best: int, precomputed: DataFrame | None
) -> DataFrame:
    """Return the containment pairs plus enough word overlap pairs to cover each query's top ``best`` matches.

    A title is pruned only if at least ``best`` others outrank it by similarity and then id. However, a title's
    containment score can be lower than its Jaccard similarity, so a query fetches one more candidate per such demoted
    title: always for long titles, and for regular titles' signature groups only when demotions exceed ``_SPARE``.
    """
    spark = sides.sparkSession
    containment_future = run_in_background(
        spark,
        lambda: materialize(
            _find_containment_pairs(sides, precomputed), "containing-pairs"
        ),
    )

    def find_demoted_pairs() -> DataFrame:
        return containment_future.result().filter(
            (F.col("query_key") != F.col("entry_key"))
            & (_word_ratio() > CONTAINMENT_SIMILARITY)
        )

    def find_regular_title_pairs() -> DataFrame:
        signatures = build_signatures(sides, threshold)
        pairs = materialize(signatures.pairs(best + _SPARE), "overlapping-pairs")
        pairs_at_limit = pairs.filter(F.col("rank") == best + _SPARE)
        if pairs_at_limit.isEmpty():
            return pairs.drop("rank")
        by_query = union_all([find_demoted_pairs(), pairs_at_limit]).groupBy(*QUERY)
        depths = by_query.agg(
            (F.count_if(F.isnull("rank")) + best).alias("depth"),
            F.max("rank").alias("met"),
        )
        depths = materialize(depths, "depths")
        candidates = lookup(pairs, depths, QUERY).filter(
            f"rank <= coalesce(depth, {best + _SPARE})"
        )
        candidates = candidates.select(*pairs.columns)
        truncated = depths.filter("depth > met").drop("met")
        return (
            candidates
            if truncated.isEmpty()
            else candidates.union(signatures.deeper_pairs(truncated))
        ).drop("rank")

    def find_long_title_pairs() -> DataFrame:
        join, sets = build_long_title_join(sides, threshold)
        pairs = join.closest_pairs(
            sets,
            best,
            lambda: find_demoted_pairs()
            .groupBy(*QUERY)
            .count()
            .toDF("scope", "key", "count"),
        )
        return pairs.withColumnRenamed("scope", "content_type")

    return union_all(
        run_concurrently(
            spark,
            containment_future.result,
            find_long_title_pairs,
            find_regular_title_pairs,
        )
    )


def find_similar_titles(
    queries: DataFrame,
    entries: DataFrame,
    threshold: Threshold = Threshold(),
    best: int | None = None,
    stop_at_equal: bool = False,
    containing: DataFrame | None = None,
) -> DataFrame:
    """Pair each query with the index titles whose similarity passes ``threshold``.

    Each row has the query, the ``entry_key``, that title's first ``entry`` and the ``similarity``. The result may
    contain duplicates. With ``best``, titles that cannot rank in a query's top ``best`` may be pruned, which keeps the
    number of pairs linear in the number of titles.

    With ``stop_at_equal``, a query with an exact match in the index returns only that title and skips the search.
    No title could score higher, but a reworded title with a smaller id could tie.

    ``containing`` is an optional precomputed result of :func:`find_containing_titles` for these titles or a superset.
    """
    titles = _stage_distinct_titles(queries, entries)
    sides = _build_join_sides(
        titles, "asked AND entry IS NULL" if stop_at_equal else "asked"
    )
    exact_pairs = titles.filter("asked AND entry IS NOT NULL").selectExpr(
        "content_type", "key AS query_key", "key AS entry_key"
    )
    if best:
        pairs = _find_top_candidate_pairs(sides, threshold, best, containing)
    else:
        containment_pairs = (
            _find_containment_pairs(sides, containing)
            if threshold.admits(CONTAINMENT_SIMILARITY)
            else exact_pairs
        )
        pairs = union_all([containment_pairs, _find_overlap_pairs(sides, threshold)])
    return _score_and_filter_pairs(
        union_all([pairs, exact_pairs]) if stop_at_equal else pairs, titles, threshold
    )


def find_containing_titles(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each query with every ``entry_key`` that it contains or is contained in. May return duplicates."""
    return _find_containment_pairs(
        _build_join_sides(_stage_distinct_titles(queries, entries))
    )


def find_overlapping_titles(
    queries: DataFrame, entries: DataFrame, threshold: Threshold
) -> DataFrame:
    """Pair each query with every ``entry_key`` whose word overlap passes ``threshold``, regardless of containment.

    May return duplicates.
    """
    return _find_overlap_pairs(
        _build_join_sides(_stage_distinct_titles(queries, entries)), threshold
    )


def group_equivalent_titles(
    queries: DataFrame, entries: DataFrame, containing: DataFrame | None = None
) -> DataFrame:
    """Map each index title to a representative (``stand_in``): the smallest key in its equivalence class.

    Equivalent titles score identically against every query. They have the same word count, the same words from the
    query vocabulary, and the same queries for which containment or equality overrides the Jaccard similarity.
    For ``containing``, see :func:`find_similar_titles`.
    """
    titles = _stage_distinct_titles(queries, entries)
    occurrences = titles.select(
        "content_type", "key", "asked", "entry", F.explode("words").alias("word")
    )
    query_words = occurrences.filter("asked").select("content_type", "word").distinct()
    shared_words = lookup(
        occurrences.filter("entry IS NOT NULL"),
        query_words,
        ["content_type", "word"],
        "left_semi",
    )
    containment_pairs = _find_containment_pairs(_build_join_sides(titles), containing)
    overridden_pairs = containment_pairs.filter(
        key_similarity("query_key", "entry_key") != _word_ratio()
    )
    features = [
        titles.filter("entry IS NOT NULL").selectExpr(
            "content_type", "key AS entry_key", "'size ' || size(words) AS trait"
        ),
        shared_words.selectExpr(
            "content_type", "key AS entry_key", "'word ' || word AS trait"
        ),
        overridden_pairs.selectExpr(
            *ENTRY_TITLE, "'query ' || query_key AS trait"
        ).distinct(),
    ]
    # A generic title is a substring of very many queries, so hash the features to 128 bits instead of collecting them.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "trait")) for seed in (1, 2))
    )
    hashed = materialize(
        union_all(features).groupBy(*ENTRY_TITLE).agg(fingerprint.alias("traits")),
        "title-traits",
    )
    representatives = hashed.groupBy("content_type", "traits").agg(
        F.min("entry_key").alias("stand_in")
    )
    return lookup(hashed, representatives, ["content_type", "traits"]).drop("traits")


def _best_match_order() -> Column:
    return F.struct(-F.col("similarity"), "entry.id")


def find_best_matches(
    queries: DataFrame,
    entries: DataFrame,
    threshold: Threshold = Threshold(),
    stop_at_equal: bool = False,
) -> DataFrame:
    """Return the most similar ``entry`` and its ``similarity`` for each query that has a match.

    Ties are broken by smallest id, except that ``stop_at_equal`` prefers an exact title match.
    """
    pairs = find_similar_titles(
        queries, entries, threshold, best=1, stop_at_equal=stop_at_equal
    )
    return first_per_key(pairs.drop("entry_key"), QUERY, _best_match_order())


def find_top_matches(
    queries: DataFrame, entries: DataFrame, threshold: Threshold, limit: int
) -> DataFrame:
    """Return up to ``limit`` entries per query, with ``rank`` ordered by descending similarity and then id."""
    pairs = find_similar_titles(queries, entries, threshold, best=limit).distinct()
    top_titles = top_per_key(pairs, QUERY, [_best_match_order()], limit).drop(
        "entry", "rank"
    )
    top_entries = top_per_key(entries, ENTRY_TITLE, ["entry.id"], limit).drop("rank")
    return top_per_key(
        lookup(top_titles, top_entries, ENTRY_TITLE),
        QUERY,
        [_best_match_order()],
        limit,
    )


def find_best_matches_with_ties(
    queries: DataFrame, entries: DataFrame, threshold: Threshold = Threshold()
) -> DataFrame:
    """Like :func:`find_best_matches`, with a ``tied`` flag set when another entry has the same similarity."""
    return (
        find_top_matches(queries, entries, threshold, limit=2)
        .groupBy(*QUERY)
        .agg(
            F.min_by("entry", "rank").alias("entry"),
            F.max("similarity").alias("similarity"),
            F.expr("count(*) = 2 AND min(similarity) = max(similarity)").alias("tied"),
        )
    )
