"""Ingestion jobs that split raw input into valid and quarantined records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.text import null_if_in
from reelwright.operators.conform import import_rows, clear_description_columns
from reelwright.operators.filters import KEPT, ImportSources, audit_listings
from reelwright.operators.keyed import union_all
from reelwright.operators.profiling import split_name, profile_types
from reelwright.operators.reconciliation import ID_LISTS, reconcile_ids, repair_id_list
from reelwright.operators.validation import with_violated_rules
from reelwright.runtime.run_log import RunLog, logged_run
from reelwright.runtime.staging import run_concurrently, materialize, save_and_reload
from reelwright.schemas import LISTING_FIELDS, LONG, struct
from reelwright.settings import FilterSettings, ImportSettings
from reelwright.sources import schema_drift
from reelwright.sources.csv_files import NULL_MARKER
from reelwright.sources.csv_records import read_csv_records
from reelwright.sources.landing import bad_records, newest_export, parse_listings
from reelwright.sources.replies import (
    decode_dataset_rows,
    parse_dataset_responses,
    parse_title_responses,
)
from reelwright.sources.routing import Route, extract_sources, with_declared_columns

# Maximum number of sample values in a log message; the message points to the full list.
_LOG_SAMPLE_LIMIT = 20
_COUNT_PATTERN = r"(?:[0-9]{1,9}(?:\.0)?)?"
_EXPORT_COLUMN_PATTERNS = {
    "record_no": "-?[0-9]+",
    "serial_episode": _COUNT_PATTERN,
    "serial_season": _COUNT_PATTERN,
}
# Key columns for sources that are not keyed by uid.
_SOURCE_KEYS = {"import_ledger": "uri", "excluded_parents": "parent_id"}


def _save_and_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    saved_df = save_and_reload(rows, path)
    return saved_df, saved_df.count()


def _save_with_quarantine(
    usable: DataFrame, name: str, rejected: DataFrame, log: RunLog
) -> list[tuple]:
    """Write usable rows to ``name`` and rejected rows to ``quarantine``; return each DataFrame with its row count."""
    return run_concurrently(
        usable.sparkSession,
        partial(_save_and_count, usable, log.path(name)),
        partial(_save_and_count, rejected, log.path("quarantine")),
    )


def run_source_check(
    spark: SparkSession, routes: Mapping[str, Route], output_dir: str
) -> DataFrame:
    """Read an import's sources without importing, and report each one's origin, row count and distinct key count."""
    with logged_run(spark, output_dir) as log, log.phase("extract"):
        extracted = extract_sources(spark, ImportSources.names(), routes, log)
    return union_all(
        [
            with_declared_columns(source.rows, name).agg(
                F.lit(name).alias("source"),
                F.lit(source.origin).alias("origin"),
                F.lit(source.origin != "primary").alias("warned"),
                F.lit(source.row_count).cast("long").alias("row_count"),
                F.count_distinct(
                    null_if_in(_SOURCE_KEYS.get(name, "uid"), ("", NULL_MARKER))
                ).alias("distinct_keys"),
            )
            for name, source in extracted.items()
        ]
    )


def run_snapshot_scan(landed_records: DataFrame, output_dir: str) -> DataFrame:
    """Parse the latest landed export, then write and return its ``listings``; bad records go to ``quarantine``."""
    with logged_run(landed_records.sparkSession, output_dir) as log, log.phase(
        "extract"
    ):
        export = newest_export(landed_records)
        records = landed_records.filter(export.holds_record())
        (listings, valid_count), (_, rejected_count) = _save_with_quarantine(
            parse_listings(records.drop("modified_at")),
            "listings",
            bad_records(records),
            log,
        )
        log.record(
            "extract",
            "catalog_drops",
            valid_count,
            valid_count + rejected_count,
            **export.to_document(),
        )
        if rejected_count:
            log.warn(
                f"{rejected_count} records of {export.file_name} are damaged and were set aside"
            )
    return listings


def run_export_load(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Recursively load the CSV exports of numbered listings under ``input_dir``; columns may be in any order.

    Writes valid records to ``listings``, malformed lines to ``quarantine`` and the per-file totals to ``counts``.
    Returns both valid and malformed rows, so that every line is accounted for.
    """
    schema = struct(record_no=LONG, **LISTING_FIELDS)
    read_options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
    with logged_run(spark, output_dir) as log, log.phase("extract"):
        records = read_csv_records(
            spark, input_dir, schema, _EXPORT_COLUMN_PATTERNS, read_options
        )
        lines = records.rows.filter("line_no > 1").select(
            "file_name", "modified_at", "line_no", "good", "fields.*"
        )
        lines = lines.to(StructType([*lines.schema[:4], *schema]))
        (_, valid_count), (_, rejected_count) = _save_with_quarantine(
            lines.filter("good").drop("good"), "listings", records.bad(), log
        )
        count_exprs = F.count_if("good").alias("good"), F.count_if(
            ~F.col("good")
        ).alias("bad")
        lines.groupBy("file_name", "modified_at").agg(*count_exprs).write.json(
            log.path("counts")
        )
        log.record("extract", "exports", valid_count, valid_count + rejected_count)
        if rejected_count:
            log.warn(
                f"{rejected_count} damaged lines were set aside in {log.path('quarantine')}"
            )
    return lines


def run_title_reply_intake(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write valid 'title' responses to ``documents``, quarantine the rest, and return all parsed responses."""
    with logged_run(responses.sparkSession, output_dir) as log, log.phase("extract"):
        parsed = materialize(parse_title_responses(responses), "title-replies")
        quarantine_columns = [
            "response_no",
            "request",
            "received_at",
            "http_status",
            "body",
            "outcome",
        ]
        (_, valid_count), (_, rejected_count) = _save_with_quarantine(
            parsed.filter("outcome = 'valid'").drop("http_status", "body", "outcome"),
            "documents",
            parsed.filter("outcome != 'valid'").select(*quarantine_columns),
            log,
        )
        log.record(
            "extract", "title_replies", valid_count, valid_count + rejected_count
        )
    return parsed


def _log_rejected_replies(rejected: DataFrame, log: RunLog) -> None:
    for fault, count in sorted(rejected.groupBy("fault").count().collect()):
        log.error(f"{count} dataset replies were set aside as {fault}")


def run_dataset_reply_intake(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``records`` of 'dataset' responses. Those without data are quarantined and logged as errors."""
    with logged_run(responses.sparkSession, output_dir) as log, log.phase("extract"):
        parsed = materialize(parse_dataset_responses(responses), "dataset-replies")
        (records, record_count), (quarantined, _) = _save_with_quarantine(
            decode_dataset_rows(parsed),
            "records",
            parsed.filter("fault IS NOT NULL").drop("data"),
            log,
        )
        log.record("extract", "dataset_records", record_count)
        _log_rejected_replies(quarantined, log)
        if missing_id_count := records.filter("content_id IS NULL").count():
            log.warn(f"{missing_id_count} dataset rows have no content_id")
    return records


def run_schema_discovery(
    responses: DataFrame,
    output_dir: str,
    declared_schema: StructType = schema_drift.DECLARED_SCHEMA,
) -> DataFrame:
    """Write the ``records`` of 'dataset' responses with all their columns, and the observed ``schema``.

    Returns one row per value. Drift from ``declared_schema`` is logged as a warning. Responses without
    data are written to ``quarantine`` and logged as errors.
    """
    spark = responses.sparkSession
    with logged_run(spark, output_dir) as log, log.phase("extract"):
        parsed = materialize(parse_dataset_responses(responses), "dataset-replies")
        profiled = materialize(
            schema_drift.describe_dataset_rows(parsed, declared_schema),
            "dataset-values",
        )
        values = schema_drift.explode_values(profiled)
        rejected = parsed.filter("fault IS NOT NULL").drop("data")
        ((_, record_count), (quarantined, _)), observed_schema = run_concurrently(
            spark,
            partial(
                _save_with_quarantine,
                schema_drift.to_variant_records(profiled),
                "records",
                rejected,
                log,
            ),
            partial(
                save_and_reload,
                schema_drift.summarize_observed_schema(values),
                log.path("schema"),
            ),
        )
        log.record("extract", "dataset_records", record_count)
        _log_rejected_replies(quarantined, log)
        drift_counts = (
            observed_schema.filter("status != 'declared'")
            .groupBy("status")
            .agg(F.count_distinct("column_name"))
        )
        for status, count in sorted(drift_counts.collect()):
            log.warn(f"{count} columns are {status}; see {log.path('schema')}")
    return values


def run_id_reconciliation(
    sources: ImportSources, output_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Reconcile the ledger and exclusion lists against the catalog, then write and return their ``entries``.

    ``proposed/<list>`` is a copy of each list with its repairable ids corrected, intended to replace the original
    after review. Entry counts are logged per list and status.
    """
    spark = sources.provider_catalog.sparkSession
    with logged_run(spark, output_dir) as log, log.phase("transform"):
        import_df = import_rows(clear_description_columns(sources), settings)
        entries = save_and_reload(
            reconcile_ids(sources, import_df), log.path("entries")
        )
        counts, *_ = run_concurrently(
            spark,
            entries.groupBy("source", "status")
            .agg(F.count("*"), F.sum("slipped_rows"))
            .collect,
            *(
                partial(
                    repair_id_list(sources, name, entries).write.parquet,
                    log.path(f"proposed/{name}"),
                )
                for name in ID_LISTS
            ),
        )
        for source, status, count, missed_row_count in sorted(counts):
            log.record(
                "transform", f"{source}: {status}", count, slipped_rows=missed_row_count
            )
            if missed_row_count:
                log.warn(
                    f"{count} mangled ids of {source} miss {missed_row_count} import rows; see {log.path('proposed')}"
                )
    return entries


def run_quarantine(
    catalog: DataFrame, output_dir: str, link_host: str = ImportSettings.link_host
) -> DataFrame:
    """Write valid listings to ``clean``; quarantine and return the rest with the ``rules`` they violate."""
    with logged_run(catalog.sparkSession, output_dir) as log, log.phase("transform"):
        validated = with_violated_rules(catalog, link_host)
        is_valid = F.size("rules") == 0
        (_, valid_count), (quarantined, rejected_count) = _save_with_quarantine(
            validated.filter(is_valid).drop("rules"),
            "clean",
            validated.filter(~is_valid),
            log,
        )
        log.record("transform", "quarantine", valid_count, valid_count + rejected_count)
    return quarantined


def run_type_split(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Write the catalog's movies and series as two partitions of ``splits``, and return one row per type.

    Each unexpected type is written to ``warnings``.
    """
    spark = catalog.sparkSession
    listings = catalog.select("*", split_name())
    with logged_run(spark, output_dir) as log, log.phase("transform"):
        listings.write.parquet(log.path("splits"), partitionBy="split")
        splits = spark.read.schema(listings.schema).parquet(log.path("splits"))
        type_profile = save_and_reload(profile_types(splits), log.path("types"))
        unexpected = type_profile.filter("unexpected").select("type", "row_count")
        unexpected.write.json(log.path("warnings"), ignoreNullFields=False)
        if count := unexpected.count():
            most_common = unexpected.orderBy(F.desc("row_count"), "type").head(
                _LOG_SAMPLE_LIMIT
            )
            type_names = ", ".join(repr(row.type) for row in most_common)
            log.warn(
                f"{count} unexpected types count as series, most often {type_names}; all are in {log.path('warnings')}"
            )
    return type_profile


def run_filter_audit(
    sources: ImportSources, output_dir: str, settings: FilterSettings = FilterSettings()
) -> DataFrame:
    """Write and return the ``audit`` of every catalog row, and log the removed row counts per rule and per phrase."""
    spark = sources.provider_catalog.sparkSession
    with logged_run(spark, output_dir) as log, log.phase("transform"):
        audit = audit_listings(sources, settings).select(
            "row_no", "uid", "outcome", "keyword_no", "parent_exempt"
        )
        audit = save_and_reload(audit, log.path("audit"))
        removals = (
            audit.filter(F.col("outcome") != KEPT)
            .groupBy("outcome", "keyword_no")
            .count()
            .collect()
        )
        for rule in sorted({removal.outcome for removal in removals}):
            log.record(
                "removed",
                rule,
                sum(count for outcome, _, count in removals if outcome == rule),
            )
        for keyword_no, count in sorted(
            (keyword_no, count) for _, keyword_no, count in removals if keyword_no
        ):
            log.record(
                "removed",
                f"keyword: {settings.excluded_phrases[keyword_no - 1]}",
                count,
            )
    return audit
