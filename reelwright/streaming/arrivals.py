"""Deduplicate a stream with bounded state, without dropping late data.

Spark's built-in deduplication either retains every key indefinitely or, with a watermark, drops late rows. Here it
handles only rows within the watermark delay of the latest event time and evicts older state. The few late rows bypass
it and are deduplicated against a persisted table of all rows seen so far.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.runtime.staging import materialize
from reelwright.sinks.versioned import VersionedTable


class StreamDeduplicator:
    """Deduplicates a stream by ``key`` into a table at ``path``. Duplicates must have the same event time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        event_time_column: str,
        watermark_delay: timedelta,
    ):
        self._kept = VersionedTable(spark, path, found_by=[key])
        self._key = key
        self._time = event_time_column
        self._delay_seconds = int(watermark_delay.total_seconds())

    def marked(self, stream: DataFrame) -> DataFrame:
        """Return the input for :meth:`settle`: all rows, plus a flagged copy of those new to the streaming state."""
        # Watermarks require a TIMESTAMP, and casting to one would depend on the session time zone.
        micros = F.expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{self._time}`)"
        )
        events = stream.withColumn("_micros", micros)
        deduplicated = (
            events.filter("_micros IS NOT NULL")
            .withColumn("_instant", F.timestamp_micros("_micros"))
            .withWatermark("_instant", f"{self._delay_seconds} seconds")
            .dropDuplicates([self._key, "_instant"])
        )
        return events.withColumn("_new", F.lit(False)).union(
            deduplicated.select(*events.columns, F.lit(True))
        )

    def settle(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Persist and return the rows of a marked batch not seen in earlier batches. Idempotent on replay."""
        # Evaluate the batch even on replay; otherwise Spark would not commit its state.
        batch = materialize(batch, "arrivals")
        if batch_id >= self._kept.next_version():
            # The watermark starts at the epoch and never exceeds this cutoff, so the state covers all newer rows.
            cutoff = self._kept.note().get("horizon", 0)
            is_recent = F.coalesce(F.col("_micros") > cutoff, F.lit(False))
            new_rows = batch.filter(F.col("_new") & is_recent).drop("_new")
            min_ts, max_ts, late_count = batch.agg(
                F.min("_micros"), F.max("_micros"), F.count_if(~is_recent)
            ).first()
            if late_count:
                new_rows = new_rows.union(
                    self._unseen(batch.filter(~is_recent).drop("_new"), min_ts, cutoff)
                )
            if max_ts is not None:
                cutoff = max(cutoff, max_ts - self._delay_seconds * 1_000_000)
            self._kept.add(new_rows, batch_id, note={"horizon": cutoff})
        return self._kept.added_in(batch_id).drop("_micros")

    def _unseen(
        self, late_rows: DataFrame, min_ts: int | None, cutoff: int
    ) -> DataFrame:
        """Return distinct late rows not yet stored, reading only table pages that match their keys and time range."""
        deduplicated = late_rows.dropDuplicates([self._key])
        if not self._kept.exists():
            return deduplicated
        in_time_range = F.isnull("_micros") | F.col("_micros").between(
            F.lit(min_ts), cutoff
        )
        existing = self._kept.read(matching=late_rows.select(self._key)).filter(
            in_time_range
        )
        return deduplicated.join(existing, self._key, "left_anti").select(
            *late_rows.columns
        )
