"""Candidate generation (blocking) for the learned title matcher, keeping a few index titles per equivalence class.

A *family* is a set of index titles with the same content type, length, word counts and entry count, and the same long
words among those that occur in any query, such as the episodes of a dated show. For a given query, they differ only
in substring containment, edit distance or shared short words. Large families have their class sizes computed by
aggregation and only the first members of each class fetched, so a query is never joined to every title that shares
a day or a month with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.similarity import MIN_SEARCH_WORD_LENGTH, Threshold
from reelwright.functions.text import words
from reelwright.operators.edit_distance import MAX_DISTANCE, find_titles_within_distance
from reelwright.operators.keyed import (
    aggregate_by,
    lookup,
    repartition_evenly,
    top_per_key,
    union_all,
    with_position,
)
from reelwright.operators.title_search import (
    ENTRY_TITLE,
    find_containing_titles,
    find_overlapping_titles,
)
from reelwright.runtime.staging import run_concurrently, materialize

CANDIDATE_THRESHOLD = Threshold(0.6)
# A query is joined to the whole family if it is at most this size, or has too many short words to enumerate subsets.
SMALL_FAMILY_SIZE = 16
_MAX_SUBSET_WORDS = 8
# The fixed rule may pick the first member of a class, which changes its features; the second represents the rest.
_CANDIDATES_PER_CLASS = 2

_MATCH_KEYS = ["query_key", "family"]
_CLASS_KEYS = [*_MATCH_KEYS, "shared"]
_CANDIDATE_COLUMNS = [*_MATCH_KEYS, *ENTRY_TITLE, "id", "entries"]


def _assign_families(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each index title with its ``family``, the family ``size`` and an ``is_first`` flag."""
    titles = aggregate_by(
        entries,
        ENTRY_TITLE,
        F.min("entry.id").alias("id"),
        F.count("*").alias("entries"),
    )
    long_words = words("entry_key", MIN_SEARCH_WORD_LENGTH)
    query_words = queries.select(
        F.explode(words("query_key", MIN_SEARCH_WORD_LENGTH)).alias("word")
    ).distinct()
    # Shuffle words with a hash of their title. The array_intersect below drops words added by hash collisions.
    title_hash = F.hash("entry_key").alias("title_hash")
    title_words = entries.select(title_hash, F.explode(long_words).alias("word"))
    shared_words = lookup(title_words, query_words, ["word"], "left_semi").groupBy(
        "title_hash"
    )
    enriched = titles.select("*", title_hash).join(
        shared_words.agg(F.collect_set("word").alias("asked")), "title_hash", "left"
    )
    verified_words = F.array_intersect(long_words, F.coalesce("asked", F.array()))
    enriched = enriched.withColumn("asked", F.sort_array(verified_words))
    sizes = F.array(
        F.length("entry_key"), F.size(words("entry_key")), F.size(long_words)
    )
    family_key = F.to_json(F.struct("content_type", "entries", sizes, "asked")).alias(
        "family"
    )
    members = materialize(
        enriched.select(*titles.columns, family_key), "family-members"
    )
    family_stats = aggregate_by(
        members,
        ["family"],
        F.count("*").alias("size"),
        F.min("entry_key").alias("first"),
    )
    with_stats = lookup(members, family_stats, ["family"]).selectExpr(
        "* EXCEPT (first)", "entry_key = first AS is_first"
    )
    return materialize(with_stats, "families")


def _short_words(key_col: str) -> Column:
    return F.array_except(words(key_col), words(key_col, MIN_SEARCH_WORD_LENGTH))


def _close_match_conditions() -> list[Column]:
    query = F.col("query_key")
    entry = F.col("entry_key")
    return [
        entry.contains(query),
        query.contains(entry),
        F.levenshtein(query, entry, MAX_DISTANCE) >= 0,
    ]


def _explode_word_subsets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per subset of its ``telling`` words, stored in ``shared``."""
    with_mask = df.withColumn(
        "mask", F.expr("explode(sequence(0, shiftleft(1, size(telling)) - 1))")
    )
    return with_mask.withColumn(
        "shared", F.expr("filter(telling, (word, at) -> getbit(mask, at) = 1)")
    ).drop("mask")


def _compute_class_sizes(
    matches: DataFrame, postings: DataFrame, close_matches: DataFrame
) -> DataFrame:
    """Count the titles that share exactly each subset of a query's short words, excluding ``close_matches``.

    Applies inclusion-exclusion to the number of titles containing each superset within the query's words.
    """
    subset_counts = lookup(
        _explode_word_subsets(repartition_evenly(matches)),
        postings.groupBy("family", "shared").count(),
        ["family", "shared"],
        "inner",
    )
    terms = _explode_word_subsets(subset_counts.withColumn("telling", F.col("shared")))
    terms = terms.selectExpr(
        *_CLASS_KEYS,
        "if((size(telling) - size(shared)) % 2 = 0, count, -count) AS count",
    )
    excluded = close_matches.join(matches, _MATCH_KEYS).withColumn(
        "shared", F.array_intersect("telling", words("entry_key"))
    )
    return (
        terms.union(excluded.select(*_CLASS_KEYS, F.lit(-1)))
        .groupBy(*_CLASS_KEYS)
        .agg(F.sum("count").alias("count"))
    )


def _find_first_members_per_class(
    matches: DataFrame, members: DataFrame, close_matches: DataFrame
) -> list[DataFrame]:
    """Find the first members of each class by scanning its posting list in id order, in exponentially growing batches."""
    postings = materialize(
        with_position(
            _explode_word_subsets(members), ["id", "entry_key"], ["family", "shared"]
        ),
        "holders",
    )
    class_sizes = _compute_class_sizes(matches, postings, close_matches)
    pending = class_sizes.select(
        *_CLASS_KEYS, F.least("count", F.lit(_CANDIDATES_PER_CLASS)).alias("wanted")
    )
    results = []
    end = 0
    while not (
        pending := materialize(pending.filter("wanted > 0"), "open-classes")
    ).isEmpty():
        start = end + 1
        end = 8 * end + _CANDIDATES_PER_CLASS
        probes = pending.withColumn(
            "position", F.expr(f"explode(sequence({start}L, {end}L))")
        )
        fetched = lookup(
            probes, postings.hint("merge"), ["family", "shared", "position"], "inner"
        )
        is_exact_overlap = F.size(
            F.array_intersect("telling", words("query_key"))
        ) == F.size("shared")
        class_members = fetched.filter(
            is_exact_overlap & ~F.greatest(*_close_match_conditions())
        )
        results.append(
            materialize(
                top_per_key(
                    class_members, _CLASS_KEYS, ["position"], _CANDIDATES_PER_CLASS
                ),
                "class-members",
            )
        )
        pending = pending.join(
            results[-1].groupBy(*_CLASS_KEYS).count(), _CLASS_KEYS, "left"
        )
        pending = pending.selectExpr(
            *_CLASS_KEYS, "wanted - zeroifnull(count) AS wanted"
        )
    return results


def _get_family_candidates(
    matches: DataFrame, titles: DataFrame, close_matches: DataFrame
) -> list[DataFrame]:
    """Return candidates from each matched family, including each class's first members not in ``close_matches``."""
    large_families = titles.filter(F.col("size") > SMALL_FAMILY_SIZE)
    family_words = large_families.select(
        "family", "size", F.explode(_short_words("entry_key")).alias("word")
    )
    common_words = (
        family_words.groupBy(*family_words.columns).count().filter("count = size")
    )
    common_words = common_words.groupBy("family").agg(
        F.collect_list("word").alias("common")
    )

    def with_distinguishing_words(df: DataFrame, key_col: str) -> DataFrame:
        distinguishing_words = F.sort_array(
            F.array_except(_short_words(key_col), F.coalesce("common", F.array()))
        )
        enriched = (
            lookup(df, common_words, ["family"])
            .withColumn("telling", distinguishing_words)
            .drop("common", "size")
        )
        return enriched.filter(F.size("telling") <= _MAX_SUBSET_WORDS)

    members = with_distinguishing_words(large_families, "entry_key")
    large_matches = lookup(
        matches, members.select("family").distinct(), ["family"], "left_semi"
    )
    large_matches = materialize(
        with_distinguishing_words(large_matches, "query_key"), "counted-matches"
    )
    exhaustive_pairs = lookup(
        matches.join(large_matches, _MATCH_KEYS, "left_anti"),
        titles,
        ["family"],
        "inner",
    )
    return (
        [exhaustive_pairs]
        if large_matches.isEmpty()
        else [
            exhaustive_pairs,
            *_find_first_members_per_class(large_matches, members, close_matches),
        ]
    )


def generate_candidate_pairs(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each query's first two candidates by ``id`` per class, with its total count in ``candidates``.

    A candidate shares enough long words with the query, is a superstring or substring of it, or is within two edits.
    """

    def match_by_word_overlap() -> tuple[DataFrame, DataFrame]:
        titles = _assign_families(queries, entries)
        representatives = titles.filter("is_first").withColumn("entry", F.struct("id"))
        matched = lookup(
            find_overlapping_titles(queries, representatives, CANDIDATE_THRESHOLD),
            representatives,
            ENTRY_TITLE,
            "inner",
        )
        return titles, materialize(
            matched.select(*_MATCH_KEYS, "size").distinct(), "matched-families"
        )

    (titles, matches), *close_match_dfs = run_concurrently(
        queries.sparkSession,
        match_by_word_overlap,
        lambda: materialize(
            find_containing_titles(queries, entries), "containing-pairs"
        ),
        lambda: materialize(
            find_titles_within_distance(queries, entries), "mistyped-pairs"
        ),
    )
    close_matches = union_all(
        [pairs.select(*ENTRY_TITLE, "query_key") for pairs in close_match_dfs]
    ).distinct()
    close_matches = materialize(
        lookup(close_matches, titles, ENTRY_TITLE, "inner").select(*_CANDIDATE_COLUMNS),
        "outstanding",
    )
    extra_matches = close_matches.join(matches, _MATCH_KEYS, "left_anti").select(
        *_MATCH_KEYS, F.lit(1)
    )
    candidate_counts = (
        matches.union(extra_matches)
        .groupBy("query_key")
        .agg(F.sum("size").alias("candidates"))
    )

    candidate_dfs = [
        close_matches,
        *_get_family_candidates(matches.drop("size"), titles, close_matches),
    ]
    shared_word_count = F.size(
        F.array_intersect(_short_words("query_key"), words("entry_key"))
    )
    pairs = union_all(
        [df.select(*_CANDIDATE_COLUMNS) for df in candidate_dfs]
    ).distinct()
    pairs = pairs.withColumn(
        "shared", F.struct(shared_word_count, *_close_match_conditions())
    )
    top_pairs = top_per_key(pairs, _CLASS_KEYS, ["id"], _CANDIDATES_PER_CLASS).select(
        *ENTRY_TITLE, "query_key", "id", "entries"
    )
    return lookup(top_pairs, candidate_counts, ["query_key"])
