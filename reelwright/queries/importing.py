"""Queries for the catalog import pipeline and its individual steps."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators import conform
from reelwright.operators.filters import split_by_type
from reelwright.operators.keyed import union_all
from reelwright.operators.profiling import compare_filter_settings
from reelwright.plans.catalog_import import (
    ValidationFailed,
    read_violations,
    run_import,
)
from reelwright.plans.intake import run_filter_audit, run_id_reconciliation
from reelwright.plans.providers import (
    CatalogProvider,
    TitleListProvider,
    run_providers,
    run_second_import,
)
from reelwright.runtime.run_log import get_latest_output_path, logged_run
from reelwright.runtime.staging import (
    run_concurrently,
    materialize,
    new_scratch_dir,
    create_small_df,
)
from reelwright.runtime.storage import Storage
from reelwright.schemas import IMPORT_FIELDS, struct
from reelwright.settings import ImportSettings
from reelwright.sinks.files import export_formats, read_files
from reelwright.sources.routing import Location, Route, table_routes
from reelwright.sources.tables import read_import_sources, read_table

VALIDATION_MODES = {
    "strict": ImportSettings(continue_on_error=False),
    "lenient": ImportSettings(continue_on_error=True),
    "unchecked": ImportSettings(validate=False),
}


def imported_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the same rows as :func:`catalog_import` without writing the output files."""
    return conform.import_rows(read_import_sources(spark, tables_dir))


def imported_rows_without_descriptions(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Return :func:`imported_rows` with plots and image URLs cleared, since no lookup uses them."""
    return conform.import_rows(
        conform.clear_description_columns(read_import_sources(spark, tables_dir))
    )


def catalog_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import and return the new movies and episodes that pass its filters, in the import schema."""
    return run_import(
        spark, table_routes(tables_dir), new_scratch_dir(spark, "import")
    ).rows


def import_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import and return the input, removed and output row counts for each step."""
    return run_import(
        spark, table_routes(tables_dir), new_scratch_dir(spark, "import")
    ).log.to_frame(spark)


def _run_import_with_validation(
    spark: SparkSession, tables_dir: str, mode: str
) -> tuple:
    try:
        run = run_import(
            spark,
            table_routes(tables_dir),
            new_scratch_dir(spark, f"import-{mode}"),
            VALIDATION_MODES[mode],
        )
        log = run.log
    except ValidationFailed as exc:
        log = exc.log
    violations = read_violations(spark, log)
    written_counts = [
        (
            read_files(spark, path, "csv", struct(**IMPORT_FIELDS)).count()
            if Storage(spark).exists(path)
            else 0
        )
        for path in (log.path("final_movies"), log.path("final_series"))
    ]
    return (
        mode,
        log.status,
        violations.get("input"),
        violations.get("output"),
        *written_counts,
    )


def catalog_import_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import in each validation mode and report its status, violation counts and rows written."""
    results = run_concurrently(
        spark,
        *[
            partial(_run_import_with_validation, spark, tables_dir, mode)
            for mode in VALIDATION_MODES
        ],
    )
    return create_small_df(
        spark,
        results,
        "mode string, status string, input_violations bigint, output_violations bigint, "
        "movies_written bigint, series_written bigint",
    )


def catalog_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the filter rule or phrase, if any, that excludes each catalog row from the import."""
    return run_filter_audit(
        read_import_sources(spark, tables_dir), new_scratch_dir(spark, "filter-audit")
    )


def import_settings_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare import row counts across all combinations of the two filter flags."""
    return compare_filter_settings(read_import_sources(spark, tables_dir))


def conform_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform all catalog movies to the import schema without filtering."""
    movies, _ = split_by_type(read_table(spark, tables_dir, "provider_catalog"))
    return conform.conform_movies(
        movies, read_table(spark, tables_dir, "id_corrections")
    )


def conform_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform all catalog episodes without filtering, using the parent series' ID, titles and external ID."""
    _, series = split_by_type(read_table(spark, tables_dir, "provider_catalog"))
    return conform.conform_episodes(
        series, read_table(spark, tables_dir, "id_corrections")
    )


def lookup_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per imported movie or series, with its import row count."""
    return conform.build_lookup_subjects(
        imported_rows_without_descriptions(spark, tables_dir)
    )


def multi_format_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the conformed movies as CSV, JSON and Parquet, skipping YAML, and read each export back."""
    output_dir = new_scratch_dir(spark, "export")
    movies = materialize(conform_movies(spark, tables_dir), "movies")
    with logged_run(spark, output_dir) as log, log.phase("load"):
        paths = export_formats(
            movies, "movies", ["csv", "json", "parquet", "yaml"], log
        )
    exports = {
        fmt: read_files(spark, path, fmt, movies.schema) for fmt, path in paths.items()
    }
    return union_all(
        [df.select(F.lit(fmt).alias("format"), "*") for fmt, df in exports.items()]
    )


def second_provider_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the second provider's import and return its final rows."""
    return run_second_import(
        spark, table_routes(tables_dir), new_scratch_dir(spark, "second-import")
    ).rows


def all_providers_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both providers plus a third with a missing catalog, and report the outcome of each."""
    output_dir = new_scratch_dir(spark, "providers")
    routes = table_routes(tables_dir)
    main_provider = CatalogProvider(routes)
    missing_catalog_routes = {
        **routes,
        "provider_catalog": Route(Location(f"{output_dir}/undelivered")),
    }
    broken_provider = CatalogProvider(
        missing_catalog_routes, replace(main_provider.settings, provider="broken")
    )
    return run_providers(
        spark, [main_provider, broken_provider, TitleListProvider(routes)], output_dir
    )


def combined_provider_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both providers and return their final rows, unioned by column name."""
    output_dir = new_scratch_dir(spark, "providers")
    routes = table_routes(tables_dir)
    run_providers(
        spark, [CatalogProvider(routes), TitleListProvider(routes)], output_dir
    )
    return spark.read.parquet(get_latest_output_path(spark, output_dir, "combined"))


def id_list_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile ledger and exclusion list IDs with the catalog, counting rows that malformed IDs fail to exclude."""
    return run_id_reconciliation(
        read_import_sources(spark, tables_dir), new_scratch_dir(spark, "reconciliation")
    )
