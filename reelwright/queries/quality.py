"""Queries that validate and profile the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators import profiling
from reelwright.operators.keyed import lookup
from reelwright.operators.validation import REQUIRED_COLUMNS, validate_sources
from reelwright.plans.intake import run_quarantine, run_type_split
from reelwright.runtime.staging import save_and_reload, new_scratch_dir
from reelwright.sources.tables import read_table, get_table_path


def catalog_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return violation counts per source and rule.

    Schemas are inferred from the files, since an explicit schema would hide missing columns.
    """
    sources = {
        name: spark.read.parquet(get_table_path(tables_dir, name))
        for name in REQUIRED_COLUMNS
    }
    return save_and_reload(
        validate_sources(sources), new_scratch_dir(spark, "validation-report")
    )


def catalog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the catalog into valid and quarantined rows; return one row per listing and violated rule."""
    quarantined = run_quarantine(
        read_table(spark, tables_dir, "provider_catalog"),
        new_scratch_dir(spark, "quarantine"),
    )
    return quarantined.select("row_no", F.explode("rules").alias("rule"), "uid")


def catalog_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate listings by uid, keeping the first and counting dropped duplicates and distinct versions."""
    return profiling.deduplicate_listings(
        read_table(spark, tables_dir, "provider_catalog"), ["title", "type", "imdb_url"]
    )


def catalog_type_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the catalog into movies and series; return the assigned split and row counts for each type."""
    return run_type_split(
        read_table(spark, tables_dir, "provider_catalog"),
        new_scratch_dir(spark, "type-split"),
    )


def season_import_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the listed, imported, duplicated and missing episode numbers per season."""
    imported_uids = (
        read_table(spark, tables_dir, "import_ledger")
        .selectExpr("uri AS uid", "true AS in_ledger")
        .distinct()
    )
    return profiling.find_season_gaps(
        lookup(
            read_table(spark, tables_dir, "provider_catalog"), imported_uids, ["uid"]
        )
    )


def provider_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each title appears in both provider catalogs or only one."""
    return profiling.compute_provider_overlap(
        read_table(spark, tables_dir, "provider_catalog"),
        read_table(spark, tables_dir, "second_catalog"),
    )


def approx_catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct counts of ids, series and titles, for estimating a run's lookup volume."""
    return profiling.profile_distinct_values(
        read_table(spark, tables_dir, "provider_catalog")
    )


def approx_heavy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the heavy-hitter series, where an incorrect match would affect the most catalog rows."""
    return profiling.find_heavy_hitter_series(
        read_table(spark, tables_dir, "provider_catalog")
    )
