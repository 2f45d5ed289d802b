"""Helpers for building small tables and comparing results."""

import csv
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reelwright.schemas import TABLE_SCHEMAS

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
# SQL expression for a string that is unique per row and resists shuffle compression.
LARGE_TEXT_SQL = (
    "concat_ws('', transform(sequence(1, 8), part -> sha2(id || ' ' || part, 512)))"
)
LARGE_TEXT_BYTES = 1024


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a source table from partial rows. Omitted columns are null; a leading surrogate key increments from 1."""
    schema = TABLE_SCHEMAS[name]
    first_column = schema.names[0]
    assert all(set(row) <= set(schema.names) for row in rows)
    if first_column.endswith("_no") or first_column == "content_id":
        rows = [
            {first_column: row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def generate_table(spark, name: str, count: int, **columns: str) -> DataFrame:
    """Generate a source table from SQL expressions over a zero-based ``id``. Omitted columns are null."""
    return (
        spark.range(count)
        .selectExpr(*(f"{sql} AS {column}" for column, sql in columns.items()))
        .to(TABLE_SCHEMAS[name])
    )


def write_tables(tables_dir, **tables: list[dict]) -> str:
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    Path(tables_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def query_arrow_table(tables_dir: str, sql: str) -> pa.Table:
    with connect(tables_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def query_rows(tables_dir: str, sql: str) -> list[dict]:
    return query_arrow_table(tables_dir, sql).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df: DataFrame, *expressions: str) -> list:
    """Collect the expressions as a sorted list of tuples, or of scalars for a single expression."""
    rows = sorted(
        (tuple(row) for row in df.selectExpr(*expressions).collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def get_latest_run_dir(output_dir) -> Path:
    """Return the directory of a job's latest run."""
    return max(Path(output_dir).glob("run-*"))


def read_json(path) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def read_csv_parts(csv_dir) -> list[dict]:
    """Read CSV part files in filename order without using Spark."""
    rows = []
    for part_path in sorted(Path(csv_dir).glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_rows_scanned(spark, df: DataFrame) -> int:
    """Execute a DataFrame and return the number of rows read by its Parquet scans."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
        leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def measure_shuffle_bytes(spark, df: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        return sum_shuffle_bytes(execution.executedPlan())


def capture_staged_dfs(monkeypatch, module) -> dict[str, DataFrame]:
    """Patch a module's ``materialize`` to capture the DataFrames it stages, keyed by purpose."""
    staged_dfs = {}
    original_materialize = module.materialize

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        staged_dfs[purpose] = df
        return original_materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return staged_dfs


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0,)
        if value is None
        else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_equal(left[name], right[name]) for name in left
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    expected = query_arrow_table(tables_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString(), (
        df.dtypes,
        expected.schema,
    )
    assert_same_rows(records(df), expected.to_pylist())
    return expected.num_rows
