"""Versioned Parquet tables that persist between job runs and are updated atomically."""

import uuid
from collections.abc import Sequence
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.operators.keyed import last_per_key, lookup
from reelwright.runtime.storage import Storage

_VERSION, _BUCKET = "_version", "_bucket"
_NUM_BUCKETS = 1 << 16
# Filtering on more buckets than this touches nearly every page anyway, so fall back to a full scan.
_MAX_BUCKETS_IN_FILTER = 512


class VersionedTable:
    """A table whose changes are written to a new directory and then published by a small commit file.

    Readers use the latest commit, so an interrupted write leaves either the old or the new version,
    never a mix. If ``key`` is set, added rows are upserted on that key. Concurrent writers are not
    supported. Superseded directories remain until the storage retention policy removes them.

    Files are sorted by a hash bucket of the ``found_by`` columns, so point lookups on those columns
    can skip unrelated Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 16,
        found_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._path = path
        self._key = list(key)
        self._compact_after = compact_after
        self._found_by = list(found_by)

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/commits/{version:012d}.json"

    def _announced_version(self) -> int | None:
        """Return the version hint from ``newest.json`` if it was committed. This avoids a directory listing."""
        try:
            hint_path = f"{self._path}/newest.json"
            version = (
                self._storage.read_json(hint_path)["version"]
                if self._storage.exists(hint_path)
                else None
            )
        except (ValueError, Py4JJavaError):
            return None
        return (
            version
            if version is not None and self._storage.exists(self._commit_path(version))
            else None
        )

    def version(self, before: int | None = None) -> int | None:
        """Return the latest version (earlier than ``before``, if given), or None if there is none."""
        latest_version = self._announced_version()
        if latest_version is not None and (before is None or latest_version < before):
            return latest_version
        versions = [
            int(entry.name.removesuffix(".json"))
            for entry in self._storage.list(f"{self._path}/commits")
        ]
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def _commit(self, before: int | None = None) -> dict | None:
        version = self.version(before)
        return (
            None
            if version is None
            else self._storage.read_json(self._commit_path(version))
        )

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version (earlier than ``before``, if given) has been committed."""
        return self.version(before) is not None

    def note(self) -> dict:
        """Return the user metadata stored with the latest commit."""
        return (self._commit() or {}).get("note", {})

    def _scan(self, commit: dict) -> DataFrame:
        paths = [f"{self._path}/{data_dir}" for data_dir in commit["folders"]]
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )

    @staticmethod
    def _newest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
        return last_per_key(rows, key, _VERSION).select(*rows.columns)

    def _with_changes(self, commit: dict, key: list[str]) -> DataFrame:
        """Merge the deltas into the base on read. The larger base is not shuffled as long as the deltas are small."""
        base_dir, *delta_dirs = commit["folders"]
        base = self._scan({**commit, "folders": [base_dir]})
        deltas = self._scan({**commit, "folders": delta_dirs})
        unchanged = base.join(
            deltas, [base[name].eqNullSafe(deltas[name]) for name in key], "left_anti"
        )
        return unchanged.union(self._newest_per_key(deltas, key))

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._found_by), F.lit(_NUM_BUCKETS)).alias(_BUCKET)

    def _in_buckets_of(self, stored: DataFrame, matching: DataFrame) -> DataFrame:
        buckets = [
            str(row[0])
            for row in matching.select(self._bucket())
            .distinct()
            .head(_MAX_BUCKETS_IN_FILTER + 1)
        ]
        if len(buckets) > _MAX_BUCKETS_IN_FILTER:
            return stored
        # An IN list of more than ten values would be pushed down to Parquet as only a min/max range filter.
        predicates = [
            f"{_BUCKET} IN ({', '.join(batch)})" for batch in batched(buckets, 10)
        ]
        return stored.filter(" OR ".join(predicates) or "false")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest snapshot of the table, or the snapshot preceding version ``before``.

        If given, ``matching`` filters the rows with a semi join before versions are merged, so the
        values in its columns must never change for a given key.
        """
        commit = self._commit(before)
        if commit is None:
            raise FileNotFoundError(f"No table has been committed at {self._path}")
        rows = stored = self._scan(commit)
        key = commit.get("key", self._key)
        if matching is not None:
            rows = (
                self._in_buckets_of(stored, matching)
                if matching.columns == self._found_by
                else stored
            )
            rows = lookup(
                rows, matching.distinct(), matching.columns, "left_semi"
            ).select(*stored.columns)
        if key and len(commit["folders"]) > 1:
            rows = (
                self._with_changes(commit, key)
                if matching is None
                else self._newest_per_key(rows, key)
            )
        return rows.drop(_VERSION, _BUCKET)

    def added_in(self, version: int) -> DataFrame:
        """Return the rows added in ``version``."""
        commit = self._storage.read_json(self._commit_path(version))
        written_rows = self._scan({**commit, "folders": commit["folders"][-1:]})
        return written_rows.filter(F.col(_VERSION) == version).drop(_VERSION, _BUCKET)

    def _publish(
        self,
        rows: DataFrame,
        version: int,
        retained_dirs: list[str],
        levels: list[int],
        note: dict | None,
    ) -> None:
        data_dir = f"data/{version:012d}-{uuid.uuid4().hex[:8]}"
        write_options = (
            {"parquet.page.row.count.limit": "1000"} if self._found_by else {}
        )
        if self._found_by:
            # Colocate adjacent buckets in one file, so a bucket lookup reads one page rather than one per file.
            rows = rows.withColumns(
                {_BUCKET: self._bucket(), "_section": F.shiftright(self._bucket(), 8)}
            )
            rows = (
                rows.hint("rebalance", "_section")
                .drop("_section")
                .sortWithinPartitions(_BUCKET)
            )
        rows.write.options(**write_options).parquet(f"{self._path}/{data_dir}")
        commit = {
            "folders": [*retained_dirs, data_dir],
            "levels": levels,
            "key": self._key,
            "note": note or {},
        }
        commit["schema"] = rows.schema.jsonValue()
        self._storage.write_json(f"{self._path}/newest.json", {"version": version})
        self._storage.publish_json(self._commit_path(version), commit)

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def replace(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the new snapshot."""
        version = self.next_version()
        self._publish(
            rows.withColumn(_VERSION, F.lit(version).cast("long")),
            version,
            [],
            [0],
            note,
        )
        return self.read()

    def add(self, rows: DataFrame, version: int, note: dict | None = None) -> bool:
        """Append or upsert ``rows`` as ``version``, such as a micro-batch ID.

        Returns False without writing if the table has already reached that version, so replaying a
        batch is idempotent. Only the new rows are written, except that every ``compact_after`` directories at
        one level are compacted into one at the next. Both the directory count and the write amplification
        therefore grow logarithmically with the number of versions.
        """
        if version < self.next_version():
            return False
        rows = rows.withColumn(_VERSION, F.lit(version).cast("long"))
        commit = self._commit() or {"folders": []}
        levels = commit.get("levels", [0] * len(commit["folders"]))
        level = 0
        while levels[-self._compact_after :] == [level] * self._compact_after:
            levels = levels[: -self._compact_after]
            level = level + 1
        if level:
            rows_to_compact = self._scan(
                {**commit, "folders": commit["folders"][len(levels) :]}
            ).drop(_BUCKET)
            rows = rows.unionByName(rows_to_compact)
            rows = self._newest_per_key(rows, self._key) if self._key else rows
        self._publish(
            rows, version, commit["folders"][: len(levels)], [*levels, level], note
        )
        return True

    def merge(self, changes: DataFrame) -> DataFrame:
        """Commit any ``changes`` as the next version and return the table. They should be cheap to recompute."""
        if not changes.isEmpty():
            self.add(changes, self.next_version())
        return self.read()
