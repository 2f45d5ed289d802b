"""Queries for the content database and for database enrichment of an import."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.functions.listings import is_movie_or_series
from reelwright.operators import conform, database
from reelwright.operators.enrichment import (
    CONFIDENCE_COLUMNS,
    DATABASE_QUALITY_COLUMNS,
    OUTCOME_COLUMNS,
    fan_out_to_episodes,
    lookup_and_score_database,
)
from reelwright.operators.reports import summarize_enrichment
from reelwright.plans.enrichment import run_database_enrichment
from reelwright.queries.importing import (
    imported_rows_without_descriptions,
    lookup_subjects,
)
from reelwright.runtime.staging import new_scratch_dir
from reelwright.settings import EnrichmentSettings
from reelwright.sources.tables import read_table


def _read_catalog_and_database(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "provider_catalog"), read_table(
        spark, tables_dir, "content_db"
    )


def database_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all database records with the 23 cleaned, typed columns used in the enriched files."""
    return database.clean_records(read_table(spark, tables_dir, "content_db"))


def database_title_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all active records whose Persian or English title contains a catalog title."""
    return database.find_title_candidates(
        *_read_catalog_and_database(spark, tables_dir)
    )


def database_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best-matching database record for each movie and series in the catalog."""
    catalog_df, content_db = _read_catalog_and_database(spark, tables_dir)
    titles_df = catalog_df.filter(is_movie_or_series()).selectExpr(
        "row_no", "title", "title_en AS titleEn"
    )
    matched_df = database.lookup_database(titles_df, content_db)
    return matched_df.select(
        "row_no", "candidates", *OUTCOME_COLUMNS, "content_id", "score"
    )


def database_by_imdb_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join catalog rows to active database records on IMDb id."""
    return database.join_records_by_imdb_id(
        *_read_catalog_and_database(spark, tables_dir)
    )


def folded_title_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match movies and series by Persian title after normalizing letter variants, digit scripts and whitespace."""
    catalog_df, content_db = _read_catalog_and_database(spark, tables_dir)
    return database.match_normalized_titles(
        catalog_df.filter(is_movie_or_series()), content_db
    )


def database_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each database lookup on completeness and on how well the title, year and type match."""
    scored_df = lookup_and_score_database(
        lookup_subjects(spark, tables_dir), read_table(spark, tables_dir, "content_db")
    )
    return scored_df.select(
        "content_type",
        "id",
        "content_id",
        "enrichment_confidence",
        *DATABASE_QUALITY_COLUMNS,
        *CONFIDENCE_COLUMNS
    )


def database_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the database enrichment on the import and return the movies and series that pass its filter."""
    df = imported_rows_without_descriptions(spark, tables_dir)
    content_db = read_table(spark, tables_dir, "content_db")
    return run_database_enrichment(
        df, content_db, new_scratch_dir(spark, "database")
    ).rows


def database_episode_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each series once and join its database match to all of its imported episodes."""
    imported_df = imported_rows_without_descriptions(spark, tables_dir)
    series_df = conform.build_lookup_subjects(imported_df).filter(
        "content_type = 'series'"
    )
    lookups_df = database.lookup_database(
        series_df, read_table(spark, tables_dir, "content_db")
    )
    return fan_out_to_episodes(
        imported_df, lookups_df, [*OUTCOME_COLUMNS, "content_id"]
    )


def database_enrichment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize database enrichment successes and scores, before and after the quality filter."""
    scored_df = lookup_and_score_database(
        lookup_subjects(spark, tables_dir), read_table(spark, tables_dir, "content_db")
    )
    summary_df = summarize_enrichment(
        scored_df, EnrichmentSettings.threshold, "database_quality_score"
    )
    return summary_df.drop("via_id", "via_title")
