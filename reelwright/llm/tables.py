"""Schemas and readers for the corpus tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.tables import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}


def scan_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(tables_dir, name)
    )


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning ``documents`` and ``pages`` if at least half of the cores would otherwise be idle."""
    df = scan_corpus_table(spark, tables_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        name in ("documents", "pages") and 2 * df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df
