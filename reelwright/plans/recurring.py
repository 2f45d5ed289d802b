"""Incremental deliveries tracked in a dedicated ledger, and corrections to completed deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.listings import import_content_type
from reelwright.operators.conform import build_lookup_subjects, apply_id_corrections
from reelwright.operators.documents import SUBJECT, assemble_documents, match_rows
from reelwright.operators.enrichment import (
    build_metadata_enriched_rows,
    lookup_and_score_metadata,
)
from reelwright.operators.keyed import lookup
from reelwright.operators.metadata import MetadataSources
from reelwright.plans.catalog_import import read_import_rows
from reelwright.plans.enrichment import read_enriched_rows
from reelwright.plans.matching import MatchRun
from reelwright.plans.workflow import MODES, Workflow
from reelwright.runtime.run_log import RunLog, get_latest_run, logged_run
from reelwright.runtime.staging import materialize, save_and_reload
from reelwright.settings import Preset
from reelwright.sinks.files import write_files
from reelwright.sinks.ledger import Ledger
from reelwright.sinks.versioned import VersionedTable
from reelwright.sources.routing import Route, extract_source

_MATCH_RESULT_COLUMNS = ["imdbId", "imdbIdSource", "unverified"]


def open_delivery_ledger(
    spark: SparkSession, routes: Mapping[str, Route | DataFrame], output_dir: str
) -> Ledger:
    """Open the delivery ledger for ``output_dir``.

    A new ledger is seeded from the directory's legacy single-table ledger if present, or else from the routed ledger.
    """
    ledger = Ledger(spark, f"{output_dir}/delivered")
    legacy_table = VersionedTable(spark, f"{output_dir}/ledger")
    if not ledger.runs():
        route = (
            legacy_table.read()
            if legacy_table.exists()
            else routes.get("import_ledger")
        )
        ledger.start(extract_source(spark, "import_ledger", route, RunLog()).rows)
    return ledger


def _record_last_delivery(spark: SparkSession, ledger: Ledger, output_dir: str) -> None:
    """Append the latest completed run to the ledger unless it is already recorded."""
    run = get_latest_run(spark, output_dir)
    if run and ledger.runs()[-1].note != (
        note := {"delivered_at": run.ended_at.isoformat()}
    ):
        ledger.add(read_import_rows(spark, f"{run.folder}/import"), note)


def run_recurring_match(
    spark: SparkSession,
    routes: Mapping[str, Route | DataFrame],
    output_dir: str,
    mode: str = "catalog_to_match",
    settings: Preset = Preset(),
) -> MatchRun:
    """Match the catalog to canonical ids incrementally, skipping records already delivered to ``output_dir``.

    Deliveries are tracked in a ledger (see :func:`open_delivery_ledger`). Each run writes its stages to its own
    directory and is committed once its log is published. Only then are its URIs appended to the ledger; if the job
    stops in between, the next run appends them first. A failed run therefore changes nothing, and no record is lost
    or delivered twice.
    """
    if ("import",) not in MODES[mode] or ("match",) not in MODES[mode]:
        raise ValueError(
            f"The mode {mode!r} does not go from an import to canonical ids"
        )
    ledger = open_delivery_ledger(spark, routes, output_dir)
    _record_last_delivery(spark, ledger, output_dir)
    with logged_run(spark, output_dir, settings.importing.provider) as log:
        match_run = Workflow(
            spark, {**routes, "import_ledger": ledger}, log.folder, settings
        ).run(mode)["match"]
        log.record(
            "load",
            "matches",
            match_run.log.output_count("matches"),
            path=match_run.log.path("matches"),
        )
    _record_last_delivery(spark, ledger, output_dir)
    return match_run


def _rematch_changed_rows(
    workflow: Workflow, corrections_df: DataFrame, log: RunLog
) -> DataFrame:
    """Recompute match rows where a correction changes the provider id of the row or of its movie or series."""
    spark = workflow.spark
    settings = workflow.settings.enrichment
    id_sources_df = spark.read.parquet(workflow.output("import", "id_sources"))
    df = apply_id_corrections(
        read_import_rows(spark, workflow.folder("import")),
        id_sources_df,
        corrections_df,
    )
    df = materialize(
        df.select(
            "*", import_content_type(), F.expr("NOT ImdbId <=> old_ImdbId AS corrected")
        ),
        "rows",
    )
    subjects_df = materialize(
        build_lookup_subjects(df).join(df.filter("corrected"), "row_no", "left_semi"),
        "subjects",
    )
    log.record("transform", "subjects_looked_up", subjects_df.count())

    sources = MetadataSources(
        *workflow.sources(log, "title_index", "title_details", "title_translations")
    )
    metadata_df = build_metadata_enriched_rows(
        lookup_and_score_metadata(subjects_df, sources, settings), settings
    )
    previous_df, database_df = (
        read_enriched_rows(spark, workflow.folder(stage))
        for stage in ("metadata", "database")
    )
    if previous_df is not None:
        changed_keys_df = subjects_df.selectExpr("content_type", "id AS provider_id")
        metadata_df = metadata_df.unionByName(
            previous_df.join(changed_keys_df, changed_keys_df.columns, "left_anti")
        )
    affected_df = lookup(
        df, subjects_df.selectExpr(*SUBJECT, "true AS redone"), SUBJECT
    ).filter("corrected OR redone")
    return match_rows(
        assemble_documents(affected_df.drop("content_type"), metadata_df, database_df)
    )


def run_rematch(workflow: Workflow, corrections_df: DataFrame) -> DataFrame:
    """Apply the full, current list of corrections to the match rows of a completed ``workflow``.

    Only movies and series whose provider id changes are looked up again. The ``rematch`` stage writes a full snapshot
    of ``match_rows``, plus the rows changed since the previous snapshot as the 18-column ``updates`` CSV. Both are
    published atomically. Returns the changed rows with their ``change`` type and ``old_`` values.
    """
    spark = workflow.spark
    delivered_df = previous_df = spark.read.parquet(
        workflow.output("match", "match_rows")
    )
    last_match, last_rematch = (
        get_latest_run(spark, workflow.folder(stage)) for stage in ("match", "rematch")
    )
    if last_rematch and last_rematch.started_at >= last_match.ended_at:
        previous_df = spark.read.parquet(f"{last_rematch.folder}/match_rows")
    with logged_run(spark, workflow.folder("rematch")) as log, log.phase("transform"):
        rematched_df = materialize(
            _rematch_changed_rows(workflow, corrections_df, log), "rematched"
        )
        current_df = save_and_reload(
            delivered_df.join(rematched_df, "row_no", "left_anti").unionByName(
                rematched_df
            ),
            log.path("match_rows"),
        )
        joined_df = current_df.join(
            previous_df.selectExpr(
                "row_no", *(f"{name} AS old_{name}" for name in _MATCH_RESULT_COLUMNS)
            ),
            "row_no",
        )
        change_expr = """CASE WHEN imdbId <=> old_imdbId THEN 'same_id' WHEN old_imdbId IS NULL THEN 'gained'
            WHEN imdbId IS NULL THEN 'lost' ELSE 'replaced' END AS change"""
        changes_df = joined_df.filter(
            " OR ".join(f"NOT {name} <=> old_{name}" for name in _MATCH_RESULT_COLUMNS)
        ).selectExpr("*", change_expr)
        changes_df = save_and_reload(changes_df, log.path("changes"))
        write_files(
            changes_df.select(*current_df.drop("row_no", "unverified").columns),
            log.path("updates"),
            "csv",
        )
        log.record("load", "updates", changes_df.count())
    return changes_df
