"""Queries for enriching imported rows with external metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.listings import is_parent
from reelwright.operators import conform, enrichment, metadata, reports
from reelwright.operators.enrichment import (
    CONFIDENCE_COLUMNS,
    METADATA_QUALITY_COLUMNS,
    OUTCOME_COLUMNS,
)
from reelwright.operators.keyed import union_all
from reelwright.operators.translations import get_usable_translations
from reelwright.plans.enrichment import (
    run_metadata_enrichment,
    write_quality_report,
    write_summary,
)
from reelwright.plans.workflow import Workflow, build_delivery_report
from reelwright.queries.importing import (
    imported_rows_without_descriptions,
    lookup_subjects,
)
from reelwright.runtime.staging import materialize, new_scratch_dir
from reelwright.settings import EnrichmentSettings
from reelwright.sources.csv_files import read_csv
from reelwright.sources.routing import table_routes
from reelwright.sources.tables import read_metadata_sources, read_table


def _build_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metadata.lookup_metadata(
        lookup_subjects(spark, tables_dir), read_metadata_sources(spark, tables_dir)
    )


def _build_scored_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = read_metadata_sources(spark, tables_dir)
    return enrichment.lookup_and_score_metadata(
        lookup_subjects(spark, tables_dir), sources
    )


def metadata_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the external ID from each provider link and join the matching metadata document, if any."""
    linked_ids = metadata.extract_linked_ids(
        read_table(spark, tables_dir, "provider_catalog")
    )
    return metadata.with_document(
        linked_ids, read_table(spark, tables_dir, "title_details"), F.col("raw_id")
    ).selectExpr(
        *linked_ids.columns,
        "document IS NOT NULL AS found",
        "document.fetch_no",
        "document.type AS imdb_type",
        "document.primary_title",
        "document.start_year",
    )


def series_id_from_episode_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each series' external ID, even when the provider links to one of its episodes."""
    sources = read_metadata_sources(spark, tables_dir)
    parents = read_table(spark, tables_dir, "provider_catalog").filter(is_parent())
    resolved = metadata.resolve_series_ids(parents, sources.index)
    return metadata.with_document(
        resolved, sources.details, F.col("series_id")
    ).selectExpr(
        *resolved.columns,
        "document.primary_title AS series_title",
        "document.start_year",
    )


def metadata_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each valid metadata document into the 19 cleaned columns used in the enriched output."""
    documents = metadata.filter_valid_documents(
        read_table(spark, tables_dir, "title_details")
    )
    return metadata.flatten_documents(documents.drop("fetched_at"))


def translation_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one usable English translation per Persian title and content type from the stored responses."""
    return get_usable_translations(read_table(spark, tables_dir, "title_translations"))


def metadata_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lookup method and confidence for each imported movie and series, including failed lookups."""
    columns = [
        "content_type",
        "id",
        "search_title",
        *OUTCOME_COLUMNS,
        "imdb_id",
        "record_source",
    ]
    return _build_lookups(spark, tables_dir).select(columns)


def metadata_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each lookup's completeness and its title, year and type match scores."""
    columns = ["content_type", "id", *METADATA_QUALITY_COLUMNS, *CONFIDENCE_COLUMNS]
    return _build_scored_lookups(spark, tables_dir).select(columns)


def metadata_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the imported rows with metadata and return the movies and series that pass the quality filter."""
    imported_df = imported_rows_without_descriptions(spark, tables_dir)
    sources = read_metadata_sources(spark, tables_dir)
    return run_metadata_enrichment(
        imported_df, sources, new_scratch_dir(spark, "metadata")
    ).rows


def episode_enrichment_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each series once and join the result to all of its imported episodes."""
    imported_df = imported_rows_without_descriptions(spark, tables_dir)
    series = conform.build_lookup_subjects(imported_df).filter(
        "content_type = 'series'"
    )
    lookups = enrichment.lookup_and_score_metadata(
        series, read_metadata_sources(spark, tables_dir)
    )
    series_columns = [*OUTCOME_COLUMNS, "imdb_id", "imdb_primary_title", "imdb_rating"]
    return enrichment.fan_out_to_episodes(imported_df, lookups, series_columns)


def complete_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import and metadata enrichment as one workflow and summarize the output of each."""
    workflow = Workflow(
        spark, table_routes(tables_dir), new_scratch_dir(spark, "complete")
    )
    results = workflow.run("complete")
    return build_delivery_report(
        results["import"], results["metadata"], workflow.settings.enrichment.threshold
    )


def enrichment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a summary of lookup successes, methods and scores, before and after the quality filter."""
    scored = materialize(
        _build_scored_lookups(spark, tables_dir).select(reports.SUMMARY_INPUT_COLUMNS),
        "scored",
    )
    return write_summary(
        scored,
        f"{new_scratch_dir(spark, 'summary')}/summary.json",
        EnrichmentSettings(),
    )


def enrichment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a completeness and confidence report, with warnings for a low-quality run."""
    path = f"{new_scratch_dir(spark, 'quality')}/quality_report.json"
    return write_quality_report(
        _build_scored_lookups(spark, tables_dir), path, EnrichmentSettings()
    )


def strategy_threshold_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare matched and retained record counts for the three lookup strategies at each preset threshold."""
    return reports.compare_strategies(
        lookup_subjects(spark, tables_dir), read_metadata_sources(spark, tables_dir)
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of the confidence and quality scores to help choose a threshold."""
    return reports.estimate_score_quantiles(_build_scored_lookups(spark, tables_dir))


def match_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 lookups per content type and method for manual review."""
    return reports.sample_for_review(_build_lookups(spark, tables_dir))


def lookup_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the cause of each failed lookup, showing whether it needs a correction, a fetch or a translation."""
    return reports.diagnose_failed_lookups(_build_lookups(spark, tables_dir))


def lookup_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the metadata service's processing time per imported movie or series and per imported row."""
    responses = read_table(spark, tables_dir, "service_responses")
    return reports.summarize_processing_time(
        lookup_subjects(spark, tables_dir), responses
    )


def enriched_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the metadata enrichment and read the enriched movies and series back from the exported CSV files."""
    imported_df = imported_rows_without_descriptions(spark, tables_dir)
    sources = read_metadata_sources(spark, tables_dir)
    run = run_metadata_enrichment(
        imported_df, sources, new_scratch_dir(spark, "metadata")
    )
    paths = [run.log.path(name) for name in ("enriched_movies", "enriched_series")]
    return union_all([read_csv(spark, path, run.rows.schema) for path in paths])
