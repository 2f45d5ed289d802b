"""Output file I/O. Each output is a new directory of part files, written in parallel."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.runtime.run_log import RunLog
from reelwright.runtime.staging import PARQUET_OPTIONS, run_concurrently
from reelwright.runtime.storage import Storage
from reelwright.sources.csv_files import CSV_OPTIONS, read_csv

_FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "json": {}, "parquet": PARQUET_OPTIONS}
CONFIDENCE_DECIMALS = 3


def write_files(rows: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write rows as 'csv' (with header, nulls as NAN), 'json' (JSON Lines) or 'parquet', in UTF-8.

    Extra ``options``, such as ``compression``, are passed to the Spark writer.
    """
    rows.write.format(file_format).options(
        **_FORMAT_OPTIONS[file_format], **options
    ).save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_files`."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return (
        spark.read.schema(schema)
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
    )


def write_enriched_csv(rows: DataFrame, path: str) -> None:
    """Write enriched rows as CSV, rounding confidence columns to three decimals (half to even)."""
    rounded_columns = {
        name: F.bround(name, CONFIDENCE_DECIMALS)
        for name in rows.columns
        if "confidence" in name
    }
    write_files(rows.withColumns(rounded_columns), path, "csv")


def export_formats(
    rows: DataFrame, output_name: str, formats: Sequence[str], log: RunLog
) -> dict[str, str]:
    """Write rows to the run output ``<output_name>.<format>`` for each format and return the paths by format.

    Unsupported formats are skipped with a warning. ``rows`` is evaluated once per format, so it should
    be cheap to recompute.
    """
    spark = rows.sparkSession
    for unsupported_format in [fmt for fmt in formats if fmt not in _FORMAT_OPTIONS]:
        log.warn(f"Skipped the unsupported export format {unsupported_format!r}")
    paths = {
        fmt: log.path(f"{output_name}.{fmt}")
        for fmt in formats
        if fmt in _FORMAT_OPTIONS
    }
    writers = [partial(write_files, rows, path, fmt) for fmt, path in paths.items()]
    row_count, *_ = run_concurrently(spark, rows.count, *writers)
    for fmt, path in paths.items():
        log.record(
            "load",
            f"{output_name}.{fmt}",
            row_count,
            bytes=Storage(spark).size_in_bytes(path),
        )
    return paths
