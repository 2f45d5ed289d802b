"""Read source tables stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwright.operators.filters import ImportSources
from reelwright.operators.metadata import MetadataSources
from reelwright.schemas import TABLE_SCHEMAS


def get_table_schema(name: str) -> StructType:
    """Return the declared schema of a source table."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(
            f"Unknown source {name!r}; the sources are {', '.join(TABLE_SCHEMAS)}"
        )
    return TABLE_SCHEMAS[name]


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(get_table_schema(name)).parquet(
        get_table_path(tables_dir, name)
    )


def read_import_sources(
    spark: SparkSession, tables_dir: str, catalog: DataFrame | None = None
) -> ImportSources:
    """Read the source tables for an import; ``catalog``, if given, overrides the stored catalog."""
    overrides = {} if catalog is None else {"provider_catalog": catalog}
    stored = {
        name: read_table(spark, tables_dir, name)
        for name in ImportSources.names()
        if name not in overrides
    }
    return ImportSources(**overrides, **stored)


def read_metadata_sources(spark: SparkSession, tables_dir: str) -> MetadataSources:
    """Read the metadata lookup tables."""
    return MetadataSources(
        index=read_table(spark, tables_dir, "title_index"),
        details=read_table(spark, tables_dir, "title_details"),
        translations=read_table(spark, tables_dir, "title_translations"),
    )
