"""Queries that plan and record calls to remote services without making network requests."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.learning.lexicon import get_bilingual_titles, learn_lexicon
from reelwright.operators.metadata import refresh_worklist
from reelwright.plans import fetching
from reelwright.plans.refreshing import run_fetch_and_enrich
from reelwright.queries.importing import (
    imported_rows_without_descriptions,
    lookup_subjects,
)
from reelwright.runtime.staging import save_and_reload, new_scratch_dir
from reelwright.sources.tables import read_metadata_sources, read_table


def translation_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the deduplicated Persian titles that need a paid translation, with their prompts."""
    sources = read_metadata_sources(spark, tables_dir)
    worklist = fetching.translation_worklist(
        lookup_subjects(spark, tables_dir), sources.details, sources.translations
    )
    return save_and_reload(worklist, new_scratch_dir(spark, "translation-worklist"))


def metadata_refresh_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return batches of ids with missing or stale metadata, prioritized by catalog row count."""
    worklist = refresh_worklist(
        read_table(spark, tables_dir, "provider_catalog"),
        read_table(spark, tables_dir, "title_details"),
    )
    return save_and_reload(worklist, new_scratch_dir(spark, "refresh-worklist"))


def rate_limited_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the import's service requests, each served from stored responses or queued within the rate limit."""
    responses, translations = (
        read_table(spark, tables_dir, name)
        for name in ("service_responses", "title_translations")
    )
    subjects = lookup_subjects(spark, tables_dir)
    return fetching.run_fetch(
        subjects,
        responses,
        new_scratch_dir(spark, "replies"),
        translations=translations,
    )


def fetch_and_enrich_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh metadata from stored responses and enrich the import; return each subject's result and record source."""
    table_names = ("title_details", "title_translations", "service_responses")
    tables = [read_table(spark, tables_dir, name) for name in table_names]
    run = run_fetch_and_enrich(
        imported_rows_without_descriptions(spark, tables_dir),
        *tables,
        new_scratch_dir(spark, "refresh")
    )
    outcome_columns = [
        "enrichment_success",
        "enrichment_method",
        "enrichment_confidence",
    ]
    record_columns = [
        "record_id AS imdb_id",
        "record_source",
        "record_title AS primary_title",
        "imdb_votes AS vote_count",
    ]
    return run.scored.selectExpr(
        "content_type", "id", "search_title", *outcome_columns, *record_columns
    )


def lexicon_title_guesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a word-by-word translation guess per worklist title, stored separately from real translations."""
    sources = read_metadata_sources(spark, tables_dir)
    worklist = fetching.translation_worklist(
        lookup_subjects(spark, tables_dir), sources.details, sources.translations
    )
    lexicon = learn_lexicon(
        get_bilingual_titles(read_table(spark, tables_dir, "provider_catalog"))
    )
    return fetching.update_title_guesses(
        worklist, lexicon, new_scratch_dir(spark, "title-guesses")
    )
