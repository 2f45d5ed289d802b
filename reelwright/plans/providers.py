"""Import jobs for the second provider and for multiple providers in a single run."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.listings import import_content_type
from reelwright.operators.conform import conform_second_catalog
from reelwright.operators.keyed import union_all
from reelwright.plans.catalog_import import ImportRun, run_import
from reelwright.runtime.run_log import logged_run
from reelwright.runtime.staging import (
    run_concurrently,
    save_and_reload,
    create_small_df,
)
from reelwright.runtime.storage import Storage
from reelwright.settings import ImportSettings, SecondProviderSettings
from reelwright.sinks.files import write_files
from reelwright.sources.routing import Route, extract_sources, with_declared_columns

_STATUS_SCHEMA = (
    "provider string, status string, rows_extracted bigint, rows_loaded bigint, "
    "movies bigint, series bigint, error string"
)


def run_second_import(
    spark: SparkSession,
    routes: Mapping[str, Route],
    output_dir: str,
    settings: SecondProviderSettings = SecondProviderSettings(),
) -> ImportRun:
    """Filter ``second_catalog`` and write the ``final_content`` CSV and ``content_statistics.json``."""
    with logged_run(spark, output_dir, settings.provider) as log:
        with log.phase("extract"):
            source = extract_sources(spark, ["second_catalog"], routes, log)[
                "second_catalog"
            ]
        content_df = conform_second_catalog(
            with_declared_columns(source.rows, "second_catalog"), settings
        )
        stats_df = content_df.groupBy("content_type").agg(
            F.count("*").alias("titles"), F.avg("rating").alias("rating")
        )
        with log.phase("load"):
            stats_rows, _ = run_concurrently(
                spark,
                stats_df.collect,
                partial(write_files, content_df, log.path("final_content"), "csv"),
            )
        title_count = sum(row.titles for row in stats_rows)
        summary = {
            "titles": title_count,
            "content_types": [row.asDict() for row in stats_rows],
        }
        Storage(spark).write_json(log.path("content_statistics.json"), summary)
        log.record("transform", "content_filtering", title_count, source.row_count)
        log.record("load", "final_content", title_count)
    return ImportRun(content_df, log)


class Provider(Protocol):
    """The provider interface required by :func:`run_providers`."""

    @property
    def name(self) -> str:
        """The provider name, used in the combined table and as the output directory name."""

    def run(self, spark: SparkSession, output_dir: str) -> ImportRun:
        """Import the provider's catalog."""

    def content_type(self) -> Column:
        """Return an expression that classifies each output row as 'movie', 'series' or null."""


@dataclass(frozen=True)
class CatalogProvider:
    """A provider with listing ids, a ledger and exclusion lists."""

    routes: Mapping[str, Route]
    settings: ImportSettings = ImportSettings()

    @property
    def name(self) -> str:
        return self.settings.provider

    def run(self, spark: SparkSession, output_dir: str) -> ImportRun:
        return run_import(spark, self.routes, output_dir, self.settings)

    def content_type(self) -> Column:
        return import_content_type()


@dataclass(frozen=True)
class TitleListProvider:
    """A provider whose catalog is a list of rated titles."""

    routes: Mapping[str, Route]
    settings: SecondProviderSettings = SecondProviderSettings()

    @property
    def name(self) -> str:
        return self.settings.provider

    def run(self, spark: SparkSession, output_dir: str) -> ImportRun:
        return run_second_import(spark, self.routes, output_dir, self.settings)

    def content_type(self) -> Column:
        return F.col("content_type")


def combine_providers(
    spark: SparkSession, dfs_by_provider: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the providers' DataFrames by column name, casting columns with conflicting types to string."""
    types_by_column = defaultdict(set)
    for df in dfs_by_provider.values():
        for name, data_type in df.dtypes:
            types_by_column[name].add(data_type)
    aligned_dfs = [
        df.withColumns(
            {
                name: F.col(name).cast("string")
                for name in df.columns
                if len(types_by_column[name]) > 1
            }
        ).withColumn("provider", F.lit(provider))
        for provider, df in dfs_by_provider.items()
    ]
    return union_all([create_small_df(spark, [], "provider string"), *aligned_dfs])


def _try_run_provider(
    spark: SparkSession, provider: Provider, output_dir: str
) -> ImportRun | Exception:
    """Run one provider, returning any exception to isolate the failure. The provider's log already records it."""
    try:
        return provider.run(spark, f"{output_dir}/providers/{provider.name}")
    except Exception as exc:
        return exc


def _build_status_row(
    provider: Provider, outcome: ImportRun | Exception, combined: DataFrame
) -> tuple:
    if isinstance(outcome, Exception):
        return (
            provider.name,
            "failed",
            None,
            None,
            None,
            None,
            f"{type(outcome).__name__}: {outcome}",
        )
    types_df = combined.filter(F.col("provider") == provider.name).select(
        provider.content_type().alias("kind")
    )
    counts = types_df.selectExpr(
        "count(*)", "count_if(kind = 'movie')", "count_if(kind = 'series')"
    ).first()
    return provider.name, "success", outcome.log.total("extract"), *counts, None


def run_providers(
    spark: SparkSession, providers: Sequence[Provider], output_dir: str
) -> DataFrame:
    """Import all providers concurrently into ``providers/<name>`` and return one status row per provider.

    Rows from successful imports are also written to a single output table, ``combined``.
    """
    names = [provider.name for provider in providers]
    if len(set(names)) < len(names):
        raise ValueError(f"Providers need different names, not {names}")
    with logged_run(spark, output_dir, ", ".join(names)) as log:
        import_tasks = [
            partial(_try_run_provider, spark, provider, output_dir)
            for provider in providers
        ]
        outcomes = dict(zip(names, run_concurrently(spark, *import_tasks), strict=True))
        dfs_by_provider = {
            name: run.rows
            for name, run in outcomes.items()
            if isinstance(run, ImportRun)
        }
        for name in outcomes.keys() - dfs_by_provider.keys():
            log.error(f"The import of {name} failed: {outcomes[name]}")
        combined_df = save_and_reload(
            combine_providers(spark, dfs_by_provider), log.path("combined")
        )
        status_tasks = [
            partial(_build_status_row, provider, outcomes[provider.name], combined_df)
            for provider in providers
        ]
        return create_small_df(
            spark, run_concurrently(spark, *status_tasks), _STATUS_SCHEMA
        )
