"""Orchestration of the pipeline stages, from the catalog to canonical ids.

Each stage writes to a subdirectory named after it and reads the completed output of its upstream stages,
so any stage can also be run or rerun independently.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators.metadata import MetadataSources
from reelwright.operators.reports import summarize_delivery
from reelwright.plans.catalog_import import ImportRun, read_import_rows, run_import
from reelwright.plans.enrichment import (
    EnrichmentRun,
    read_enriched_rows,
    run_database_enrichment,
    run_metadata_enrichment,
)
from reelwright.plans.intake import run_snapshot_scan
from reelwright.plans.matching import MatchRun, run_aggregation, run_match
from reelwright.runtime.run_log import (
    RunLog,
    get_latest_output_path,
    get_latest_run,
    logged_run,
)
from reelwright.runtime.staging import run_concurrently, create_small_df
from reelwright.settings import Preset
from reelwright.sinks.ledger import Ledger
from reelwright.sources.landing import as_catalog
from reelwright.sources.routing import Route, extract_sources, with_declared_columns

# The stages of each mode. Stages in the same tuple are independent and run concurrently.
MODES = {
    "import_only": [("import",)],
    "enrichment_only": [("metadata",)],
    "database_enrichment": [("database",)],
    "complete": [("import",), ("metadata",)],
    "aggregate": [("documents",)],
    "match": [("match",)],
    "catalog_to_match": [
        ("import",),
        ("metadata", "database"),
        ("documents",),
        ("match",),
    ],
    "snapshot_to_match": [
        ("snapshot",),
        ("import",),
        ("metadata", "database"),
        ("documents",),
        ("match",),
    ],
}


@dataclass(frozen=True)
class Workflow:
    """A provider's pipeline, configured with its source routes, output directory and settings."""

    spark: SparkSession
    routes: Mapping[str, Route | DataFrame | Ledger]
    output_dir: str
    settings: Preset = Preset()

    def folder(self, stage: str) -> str:
        """Return the output directory of a stage."""
        return f"{self.output_dir}/{stage}"

    def output(self, stage: str, name: str) -> str:
        """Return the path of the named output from a stage's latest completed run."""
        return get_latest_output_path(self.spark, self.folder(stage), name)

    def run(
        self,
        mode: str = "complete",
        resume: bool = False,
        stop_after: str | None = None,
    ) -> dict:
        """Run the stages of a mode, through ``stop_after`` if given, and return their results by stage.

        If a stage fails, its exception propagates and downstream stages don't start. With ``resume``, a
        completed stage is reused unless an upstream stage has run since. A stage is complete only
        once its log, which is published after all of its outputs, marks it as such.
        """
        steps = self._steps(mode, resume, stop_after)
        results = {}
        if not steps:
            return results
        with logged_run(
            self.spark, self.output_dir, self.settings.importing.provider
        ) as log:
            for stages in steps:
                tasks = [partial(self._run_stage, stage, mode, log) for stage in stages]
                results.update(
                    zip(stages, run_concurrently(self.spark, *tasks), strict=True)
                )
        return results

    def _steps(
        self, mode: str, resume: bool, stop_after: str | None
    ) -> list[list[str]]:
        if mode not in MODES:
            raise ValueError(f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}")
        steps, upstream_runs = [], []
        for stages in MODES[mode]:
            runs = {
                stage: get_latest_run(self.spark, self.folder(stage))
                for stage in stages
                if resume and not steps
            }
            reusable_runs = {
                stage: run
                for stage, run in runs.items()
                if run
                and all(
                    upstream.ended_at <= run.started_at for upstream in upstream_runs
                )
            }
            upstream_runs += reusable_runs.values()
            if pending_stages := [
                stage for stage in stages if stage not in reusable_runs
            ]:
                steps.append(pending_stages)
            if stop_after in stages:
                break
        return steps

    def _run_stage(self, stage: str, mode: str, log: RunLog):
        stage_runners = {
            "snapshot": partial(self._snapshot, log),
            "import": partial(self._import, from_snapshot=("snapshot",) in MODES[mode]),
            "metadata": partial(self._metadata, log),
            "database": partial(self._database, log),
            "documents": self._documents,
            "match": self._match,
        }
        with log.phase(stage):
            return stage_runners[stage]()

    def sources(self, log: RunLog, *names: str) -> list[DataFrame]:
        """Read the named sources from their routes, ensuring that all declared columns are present."""
        extracted = extract_sources(self.spark, names, self.routes, log)
        return [with_declared_columns(extracted[name].rows, name) for name in names]

    def _import_rows(self) -> DataFrame:
        return read_import_rows(self.spark, self.folder("import"))

    def _snapshot(self, log: RunLog) -> DataFrame:
        return run_snapshot_scan(
            *self.sources(log, "catalog_drops"), self.folder("snapshot")
        )

    def _import(self, from_snapshot: bool) -> ImportRun:
        routes = dict(self.routes)
        if from_snapshot:
            routes["provider_catalog"] = as_catalog(
                self.spark.read.parquet(self.output("snapshot", "listings"))
            )
        return run_import(
            self.spark, routes, self.folder("import"), self.settings.importing
        )

    def _metadata(self, log: RunLog) -> EnrichmentRun:
        sources = MetadataSources(
            *self.sources(log, "title_index", "title_details", "title_translations")
        )
        return run_metadata_enrichment(
            self._import_rows(),
            sources,
            self.folder("metadata"),
            self.settings.enrichment,
        )

    def _database(self, log: RunLog) -> EnrichmentRun:
        (content_db,) = self.sources(log, "content_db")
        return run_database_enrichment(
            self._import_rows(),
            content_db,
            self.folder("database"),
            self.settings.enrichment,
        )

    def _documents(self) -> str:
        enriched_dfs = [
            read_enriched_rows(self.spark, self.folder(stage))
            for stage in ("metadata", "database")
        ]
        return run_aggregation(
            self._import_rows(), *enriched_dfs, self.folder("documents")
        )

    def _match(self) -> MatchRun:
        return run_match(
            self.spark, self.output("documents", "documents"), self.folder("match")
        )


def build_delivery_report(
    import_run: ImportRun, enrichment_run: EnrichmentRun, threshold: float
) -> DataFrame:
    """Summarize the import and metadata enrichment results of a complete run by content type."""
    movies = import_run.log.output_count("final_movies")
    series = import_run.log.output_count("final_series")
    import_counts_df = create_small_df(
        import_run.rows.sparkSession,
        [
            ("movie", "success", movies),
            ("series", "success", series),
            ("all", "success", movies + series),
        ],
        "content_type string, status string, imported_rows bigint",
    )
    return import_counts_df.join(
        summarize_delivery(enrichment_run.scored, threshold), "content_type"
    )
