"""Streaming metrics for the provider feed, imports and remote services.

These jobs never drop late data: a row updates the metrics for its day or hour regardless of when it arrives.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.import_lag import import_lag
from reelwright.operators.keyed import union_all
from reelwright.operators.validation import get_listing_rules
from reelwright.runtime.staging import materialize
from reelwright.settings import ImportSettings
from reelwright.sinks.versioned import VersionedTable
from reelwright.sources.replies import succeeded
from reelwright.streaming.arrivals import StreamDeduplicator
from reelwright.streaming.jobs import StreamJob, StreamOutput

DAILY_RULES = (
    "null_uid",
    "missing_title",
    "invalid_type",
    "parent_with_parent",
    "invalid_imdb_url",
)
_SERVICE_HOUR_KEY = ["service", "hour_start"]


def start_daily_validation(
    listings: DataFrame, output: StreamOutput, link_host: str = ImportSettings.link_host
) -> StreamJob:
    """Maintain the ``daily_validation`` table with row counts and per-rule violation counts by listing date."""
    violations = {
        name: rule.broken
        for name, rule in get_listing_rules(link_host).items()
        if name in DAILY_RULES
    }
    daily_counts = listings.groupBy(F.col("listed_at").cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
        F.count_if(reduce(or_, violations.values())).alias("bad_rows"),
    )
    return output.upsert(daily_counts, "daily_validation", ["day"])


def _to_call_metrics(calls: DataFrame) -> DataFrame:
    """Convert each call to a metrics row that can be aggregated by service and hour."""
    status = F.col("http_status")
    # Build from the date and hour, because truncating would depend on the session time zone.
    hour_start = F.expr(
        "CAST(date(received_at) AS timestamp_ntz) + make_dt_interval(0, hour(received_at))"
    )
    counters = {
        "calls": F.lit(True),
        "succeeded": succeeded(),
        "not_found": status.eqNullSafe(404),
        "throttled": status.eqNullSafe(429),
        "timed_out": status.isNull(),
        "timed_calls": F.isnotnull("elapsed_ms"),
        "total_elapsed_ms": F.col("elapsed_ms"),
    }
    metrics = [value.cast("long").alias(name) for name, value in counters.items()]
    return calls.select(
        "service",
        hour_start.alias("hour_start"),
        *metrics,
        F.expr("elapsed_ms AS max_elapsed_ms"),
    )


def start_service_health(
    responses: DataFrame, output: StreamOutput, delay: timedelta = timedelta(days=1)
) -> StreamJob:
    """Maintain the ``service_health`` table with call counts, outcomes and latency per service and hour.

    Each call is counted once, even with duplicate or late deliveries. Streaming state holds only calls within
    ``delay`` of the latest event time; the hourly metrics are updated incrementally in the stored table.
    """
    spark = responses.sparkSession
    deduplicator = StreamDeduplicator(
        spark, output.path("calls"), "response_no", "received_at", delay
    )
    table = VersionedTable(spark, output.path("service_health"), _SERVICE_HOUR_KEY)

    def upsert_metrics(batch: DataFrame, batch_id: int) -> None:
        metrics = _to_call_metrics(deduplicator.settle(batch, batch_id))
        if table.exists():
            metrics = metrics.union(
                table.read(matching=metrics.select(*_SERVICE_HOUR_KEY)).select(
                    *metrics.columns
                )
            )
        sums = [
            F.sum(name).alias(name)
            for name in metrics.drop(*_SERVICE_HOUR_KEY, "max_elapsed_ms").columns
        ]
        avg_latency = F.try_divide(
            F.sum("total_elapsed_ms"), F.sum("timed_calls")
        ).alias("avg_elapsed_ms")
        max_latency = F.max("max_elapsed_ms").alias("max_elapsed_ms")
        table.add(
            metrics.groupBy(*_SERVICE_HOUR_KEY).agg(*sums, avg_latency, max_latency),
            batch_id,
        )

    def read_metrics() -> DataFrame:
        return table.read().drop("timed_calls", "total_elapsed_ms")

    calls = responses.select(
        "response_no", "service", "received_at", "http_status", "elapsed_ms"
    )
    return output.journaled(
        deduplicator.marked(calls), "service_health", upsert_metrics, read_metrics
    )


def start_import_lag(
    listings: DataFrame, ledger: DataFrame, output: StreamOutput, allowed_days: int = 7
) -> StreamJob:
    """Maintain the ``import_lag`` table: whether each listing has a matching ledger entry, and the lag between them.

    A stream-stream join would need a watermark to emit unmatched listings, and would then drop ledger entries
    that arrive after it. Instead, both streams are persisted and each batch recomputes the lag for its uids.
    """
    spark = listings.sparkSession
    event_log = VersionedTable(spark, output.path("events"), found_by=["uid"])
    lag_table = VersionedTable(spark, output.path("import_lag"), ["row_no"])

    def upsert_lags(batch: DataFrame, batch_id: int) -> None:
        event_log.add(batch, batch_id)
        affected = materialize(
            event_log.read(matching=event_log.added_in(batch_id).select("uid")),
            "touched-events",
        )
        lag_table.add(
            import_lag(
                affected, affected.withColumnRenamed("uid", "uri"), allowed_days
            ),
            batch_id,
        )

    streams = [
        listings.select("uid", "row_no", "listed_at"),
        ledger.selectExpr("uri AS uid", "imported_at"),
    ]
    events = union_all([stream.dropna() for stream in streams])
    return StreamJob(
        [output.start(events.writeStream.foreachBatch(upsert_lags), "import_lag")],
        lag_table.read,
    )
