"""The CSV dialect of the output files. External files are read by :mod:`reelwright.sources.csv_records`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARKER = "NAN"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read output CSV files whose column order matches ``schema``. Empty fields and NAN are read as null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, emptyValue=NULL_MARKER)
        .csv(path)
    )
