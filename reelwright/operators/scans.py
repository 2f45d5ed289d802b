"""Distributed prefix scans (running totals and minima) that avoid a single-partition sort.

Rows are partitioned into sections. Each section is scanned independently and reduced to a partial aggregate. The
partial aggregates are scanned recursively, and each section's carry-in is then combined with its local results.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.runtime.staging import materialize

# Maximum rows per window partition. Three levels of sections cover four trillion rows.
SECTION_ROWS = 1 << 14


class ScanAggregate(NamedTuple):
    """A per-row SQL ``value``, an aggregate function (``reduce``) and a merge for two partial results (``combine``)."""

    value: str
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: str) -> ScanAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return ScanAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def least(value: str) -> ScanAggregate:
    """Build a running minimum over the preceding rows, which is null if there are none."""
    return ScanAggregate(value, F.min, F.least)


def prefix_scan(
    rows: DataFrame, position: str, size: int, **folds: ScanAggregate
) -> DataFrame:
    """Add an exclusive prefix scan column for each aggregate in ``folds``. Aggregates may reference earlier ones.

    ``position`` is a SQL expression giving each row a unique number in ``[0, size)``; gaps are allowed. The rows are
    shuffled once and remain partitioned by the added ``section`` column.
    """
    rows = rows.withColumn("section", F.expr(f"({position}) div {SECTION_ROWS}"))
    window = (
        Window.partitionBy("section")
        .orderBy(F.expr(position))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, agg in folds.items():
        agg_expr = agg.reduce(F.expr(agg.value))
        carry_in = F.lit(None)
        if size > SECTION_ROWS:
            partials = materialize(
                rows.groupBy("section").agg(agg_expr).toDF("number", "summary"),
                "sections",
            )
            prefixes = prefix_scan(
                partials,
                "number",
                ceil(size / SECTION_ROWS),
                before=agg._replace(value="summary"),
            )
            rows = rows.join(
                prefixes.selectExpr("number AS section", "before AS _carried"),
                "section",
                "left",
            )
            carry_in = F.col("_carried")
        rows = rows.withColumn(name, agg.combine(agg_expr.over(window), carry_in)).drop(
            "_carried"
        )
    return rows
