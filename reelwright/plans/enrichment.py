"""Jobs that enrich an import from external metadata or from the content database.

Each run writes:

- ``enriched_movies``, ``enriched_series``: the rows that pass the quality filter, as CSV
- ``enriched_rows``: the same rows as unrounded Parquet, for downstream jobs
- ``enrichment_metadata.json``: totals, methods, quality counts and the settings used
- ``quality_report.json``: completeness and confidence (metadata enrichment only)
- ``metrics.json``: the run log
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import reports
from reelwright.operators.conform import build_lookup_subjects
from reelwright.operators.enrichment import (
    build_database_enriched_rows,
    build_metadata_enriched_rows,
    lookup_and_score_database,
    lookup_and_score_metadata,
)
from reelwright.operators.metadata import MetadataSources
from reelwright.runtime.run_log import RunLog, get_latest_run, logged_run, now
from reelwright.runtime.staging import (
    run_concurrently,
    materialize,
    save_and_reload,
    create_small_df,
)
from reelwright.runtime.storage import Storage
from reelwright.settings import EnrichmentSettings
from reelwright.sinks.files import write_enriched_csv

_RECOMMENDATIONS = {
    "warn_success": "Many lookups fail: translate the missing titles, refresh the metadata or lower the threshold.",
    "warn_confidence": "Confidence is low on average: check the title matches and correct the provider's ids.",
}


@dataclass(frozen=True)
class EnrichmentRun:
    """The enriched ``rows``, all ``scored`` lookups before the quality filter, and the run log."""

    rows: DataFrame
    scored: DataFrame
    log: RunLog


def write_summary(
    scored: DataFrame,
    path: str,
    settings: EnrichmentSettings,
    quality: str = "data_quality_score",
) -> DataFrame:
    """Write a run's six summary rows, method counts and settings as JSON, and return the summary rows."""
    spark = scored.sparkSession
    summary = reports.summarize_enrichment(scored, settings.threshold, quality)
    summary_rows, method_counts = run_concurrently(
        spark, summary.collect, reports.count_by_method(scored).collect
    )
    document = {
        "settings": asdict(settings),
        "summary": [row.asDict() for row in summary_rows],
        "methods": [row.asDict() for row in method_counts],
    }
    Storage(spark).write_json(path, document)
    return create_small_df(spark, summary_rows, summary.schema)


def write_quality_report(
    scored: DataFrame, path: str, settings: EnrichmentSettings
) -> DataFrame:
    """Write the quality report as JSON, with completeness rates and a recommendation per warning, and return its rows."""
    report = reports.quality_report(scored, settings.threshold)
    stages = report.collect()
    stage_reports = [
        {
            **stage.asDict(),
            "completeness": {
                field: stage[name] / stage.total_records
                for name, field in reports.COMPLETENESS_COLUMNS.items()
            },
            "recommendations": [
                message
                for warning, message in _RECOMMENDATIONS.items()
                if stage[warning]
            ],
        }
        for stage in stages
    ]
    Storage(scored.sparkSession).write_json(
        path, {"analysed_at": now(), "stages": stage_reports}
    )
    return create_small_df(scored.sparkSession, stages, report.schema)


def _write_outputs(
    enriched: DataFrame, log: RunLog, report_writers: list[Callable]
) -> DataFrame:
    movies = enriched.filter("content_type = 'movie'")
    series = enriched.filter("content_type = 'series'").orderBy("provider_id")
    with log.phase("load"):
        saved_df, counts, *_ = run_concurrently(
            enriched.sparkSession,
            partial(save_and_reload, enriched, log.path("enriched_rows")),
            enriched.groupBy("content_type").count().collect,
            partial(write_enriched_csv, movies, log.path("enriched_movies")),
            partial(write_enriched_csv, series, log.path("enriched_series")),
            *report_writers,
        )
    log.record("load", "enriched_movies", dict(counts).get("movie", 0))
    log.record("load", "enriched_series", dict(counts).get("series", 0))
    return saved_df


def write_metadata_enrichment(
    scored: DataFrame, log: RunLog, settings: EnrichmentSettings
) -> EnrichmentRun:
    """Filter scored metadata lookups, and write them with their reports as the outputs of a run."""
    writers = []
    if settings.write_run_metadata:
        writers.append(
            partial(
                write_summary, scored, log.path("enrichment_metadata.json"), settings
            )
        )
    if settings.write_quality_report:
        writers.append(
            partial(
                write_quality_report, scored, log.path("quality_report.json"), settings
            )
        )
    return EnrichmentRun(
        _write_outputs(build_metadata_enriched_rows(scored, settings), log, writers),
        scored,
        log,
    )


def run_metadata_enrichment(
    import_df: DataFrame,
    sources: MetadataSources,
    output_dir: str,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> EnrichmentRun:
    """Enrich each movie and series in ``import_df`` with external metadata, and write the results."""
    with logged_run(import_df.sparkSession, output_dir) as log:
        with log.phase("lookup"):
            scored = materialize(
                lookup_and_score_metadata(
                    build_lookup_subjects(import_df), sources, settings
                ),
                "scored",
            )
        return write_metadata_enrichment(scored, log, settings)


def run_database_enrichment(
    import_df: DataFrame,
    content_db: DataFrame,
    output_dir: str,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> EnrichmentRun:
    """Link each movie and series in ``import_df`` to the content database, and write the results."""
    with logged_run(import_df.sparkSession, output_dir) as log:
        with log.phase("lookup"):
            scored = materialize(
                lookup_and_score_database(
                    build_lookup_subjects(import_df), content_db, settings
                ),
                "scored",
            )
        writers = []
        if settings.write_run_metadata:
            path = log.path("enrichment_metadata.json")
            writers.append(
                partial(write_summary, scored, path, settings, "database_quality_score")
            )
        enriched = _write_outputs(
            build_database_enriched_rows(scored, settings), log, writers
        )
    return EnrichmentRun(enriched, scored, log)


def read_enriched_rows(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Return the rows of the latest completed enrichment run in ``output_dir``, or None if there is none."""
    run = get_latest_run(spark, output_dir)
    return spark.read.parquet(f"{run.folder}/enriched_rows") if run else None
