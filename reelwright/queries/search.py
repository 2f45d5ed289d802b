"""Queries that match the catalog's English titles against the metadata index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.listings import is_movie_or_series
from reelwright.functions.similarity import Threshold
from reelwright.learning.confidence import search_accuracy
from reelwright.operators.assignment import assign_one_to_one
from reelwright.operators.edit_distance import find_nearest_titles
from reelwright.operators.keyed import lookup
from reelwright.operators.title_search import (
    QUERY,
    find_best_matches,
    build_english_title_queries,
    build_searchable_entries,
    find_top_matches,
)
from reelwright.sources.tables import read_table

# In shorter titles, an edit distance of two indicates a different word rather than a typo.
MIN_TYPO_TITLE_LENGTH = 8


def _get_distinct_titles(listings: DataFrame) -> DataFrame:
    return build_english_title_queries(listings).select("title_en", *QUERY).distinct()


def _read_catalog_and_entries(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    title_index = read_table(spark, tables_dir, "title_index")
    return read_table(spark, tables_dir, "provider_catalog"), build_searchable_entries(
        title_index
    )


def title_search_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each English title with its best index match of the same content type, if any passes the threshold."""
    catalog, entries = _read_catalog_and_entries(spark, tables_dir)
    return lookup(
        _get_distinct_titles(catalog),
        find_best_matches(build_english_title_queries(catalog), entries),
        QUERY,
    ).selectExpr(
        "title_en",
        "content_type",
        "entry.id AS match_id",
        "entry.primary_title AS match_title",
        "similarity",
    )


def approx_title_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a cheaper :func:`title_search_match` that skips fuzzy matching for titles with an exact index match.

    Similarity scores are identical; only tie-breaking between equally similar entries may differ.
    """
    catalog, entries = _read_catalog_and_entries(spark, tables_dir)
    matches = find_best_matches(
        build_english_title_queries(catalog), entries, stop_at_equal=True
    )
    joined = lookup(_get_distinct_titles(catalog), matches, QUERY)
    return joined.selectExpr(
        "title_en", "content_type", "entry.id AS match_id", "similarity"
    )


def title_review_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five candidates per movie or series title, including near misses, for manual review."""
    catalog, entries = _read_catalog_and_entries(spark, tables_dir)
    movies_and_series = catalog.filter(is_movie_or_series())
    candidates = find_top_matches(
        build_english_title_queries(movies_and_series),
        entries,
        Threshold(0.6, inclusive=True),
        limit=5,
    )
    return lookup(
        _get_distinct_titles(movies_and_series), candidates, QUERY, "inner"
    ).selectExpr(
        "title_en",
        "content_type",
        "rank",
        "entry.id AS candidate_id",
        "entry.primary_title AS candidate_title",
        "entry.start_year",
        "similarity",
    )


def typo_title_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest entry within edit distance two for titles that the token-based search leaves unmatched."""
    catalog, entries = _read_catalog_and_entries(spark, tables_dir)
    titles = _get_distinct_titles(catalog).filter(
        F.length("query_key") >= MIN_TYPO_TITLE_LENGTH
    )
    unmatched = lookup(titles, find_best_matches(titles, entries), QUERY, "left_anti")
    return lookup(
        titles, find_nearest_titles(unmatched, entries), QUERY, "inner"
    ).selectExpr(
        "title_en",
        "content_type",
        "entry.id AS match_id",
        "entry.primary_title AS match_title",
        "distance",
        "tied",
    )


def one_to_one_title_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign ids to movie and series titles so that no two titles (e.g. a movie and its sequel) share an id."""
    catalog, entries = _read_catalog_and_entries(spark, tables_dir)
    assignments = assign_one_to_one(
        build_english_title_queries(catalog.filter(is_movie_or_series())), entries
    )
    return assignments.selectExpr(
        "query_key AS title_key", "content_type", "match_id", "similarity"
    )


def title_match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure title search accuracy, using the provider's ids as ground truth."""
    return search_accuracy(
        read_table(spark, tables_dir, "provider_catalog"),
        read_table(spark, tables_dir, "title_index"),
    )
