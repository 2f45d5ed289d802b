"""Compute the lag between each listing and its import."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.keyed import lookup, union_all


def _find_next_imports(listings: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Return the earliest ``imported_at`` at or after each ``listed_at``, per uid.

    A forward as-of join that avoids a many-to-many join of listings and ledger entries. Events are sorted
    within hourly buckets per uid; across buckets, only each hour's first import is considered.
    """
    events = union_all(
        [
            listings.selectExpr("uid", "listed_at AS moment", "true AS is_listing"),
            ledger_entries.selectExpr(
                "uri AS uid", "imported_at AS moment", "imported_at"
            ),
        ]
    )
    events = (
        events.groupBy("uid", "moment")
        .agg(
            F.max("is_listing").alias("is_listing"),
            F.max("imported_at").alias("imported_at"),
        )
        .withColumn("hour", F.expr("unix_date(date(moment)) * 24L + hour(moment)"))
    )
    later_hours_window = (
        Window.partitionBy("uid")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_import_by_hour = (
        events.groupBy("uid", "hour")
        .agg(F.min("imported_at").alias("first_entry"))
        .select(
            "uid",
            "hour",
            F.min("first_entry").over(later_hours_window).alias("in_later_hours"),
        )
    )
    same_hour_window = Window.partitionBy("uid", "hour").orderBy(F.desc("moment"))
    listing_events = events.withColumn(
        "in_same_hour", F.min("imported_at").over(same_hour_window)
    ).filter("is_listing")
    return lookup(listing_events, next_import_by_hour, ["uid", "hour"]).selectExpr(
        "uid",
        "moment AS listed_at",
        "coalesce(in_same_hour, in_later_hours) AS imported_at",
    )


def import_lag(
    catalog: DataFrame, ledger: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Match each dated listing to its first ledger entry within ``max_lag_days`` and compute the lag in seconds."""
    listings = catalog.select("row_no", "uid", "listed_at").dropna()
    next_imports = _find_next_imports(
        listings, ledger.select("uri", "imported_at").dropna()
    )
    next_imports = next_imports.filter(
        f"imported_at <= listed_at + INTERVAL {max_lag_days} DAYS"
    )
    return lookup(listings, next_imports, ["uid", "listed_at"]).selectExpr(
        *listings.columns,
        "imported_at",
        "(imported_at - listed_at) div INTERVAL 1 SECOND AS lag_seconds",
        "imported_at IS NOT NULL AS on_time",
    )
