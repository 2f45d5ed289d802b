"""Entity resolution queries that follow parent links and shared ids transitively."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators.graph import resolve_roots
from reelwright.operators.identity import build_identity_clusters
from reelwright.operators.keyed import first_per_key
from reelwright.plans.stores import run_golden_records
from reelwright.runtime.staging import new_scratch_dir
from reelwright.sources.tables import read_table


def series_root_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each listing to its root series, flagging parent chains that end in a cycle or a missing parent."""
    listings_df = read_table(spark, tables_dir, "provider_catalog").filter(
        "uid IS NOT NULL"
    )
    edges_df = first_per_key(
        listings_df.selectExpr("uid AS node", "serial_parent_id AS link", "row_no"),
        ["node"],
    )
    return resolve_roots(edges_df.drop("row_no")).withColumnsRenamed(
        {"node": "uid", "root": "root_uid"}
    )


def title_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster provider titles and database records by shared external ids."""
    table_names = ("provider_catalog", "id_corrections", "content_db")
    return build_identity_clusters(
        *[read_table(spark, tables_dir, name) for name in table_names]
    )


def content_db_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each title's editions and duplicates in the database into one golden record."""
    return run_golden_records(
        read_table(spark, tables_dir, "content_db"), new_scratch_dir(spark, "golden")
    )
