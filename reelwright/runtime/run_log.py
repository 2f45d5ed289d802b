"""Per-run output directories and logs of phases, row counts, errors and warnings.

Each run writes to a new ``run-<number>`` subdirectory of the job's output directory and finishes by publishing
``metrics.json`` there. Readers use the outputs of the latest completed run, so a rerun replaces all outputs
atomically, a failed or killed run leaves them unchanged, and no job ever deletes a file. Concurrent runs
must not share an output directory.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelwright import __version__
from reelwright.runtime.staging import create_small_df
from reelwright.runtime.storage import Storage

logger = logging.getLogger("reelwright")

_LOG_NAME = "metrics.json"
_RUN_FOLDER = re.compile(r"run-([0-9]+)")
_OPERATIONS_SCHEMA = (
    "phase string, operation string, input_count bigint, output_count bigint, "
    "removed_count bigint, removal_rate double, parents_kept bigint"
)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class OperationMetrics:
    """Row counts for one operation. The input count applies only to transformations."""

    phase: str
    name: str
    output_count: int
    input_count: int | None = None
    details: dict = field(default_factory=dict)

    @property
    def removed_count(self) -> int | None:
        return (
            None if self.input_count is None else self.input_count - self.output_count
        )

    @property
    def removal_rate(self) -> float | None:
        """Percentage of input rows removed."""
        if self.input_count is None:
            return None
        return 100 * self.removed_count / self.input_count if self.input_count else 0.0


@dataclass
class RunLog:
    """Status, timings, metrics, errors and warnings for one job run."""

    folder: str = ""
    provider: str = "main"
    status: str = "running"
    started_at: datetime = field(default_factory=now)
    phases: dict[str, dict] = field(default_factory=dict)
    operations: list[OperationMetrics] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)

    def path(self, output_name: str) -> str:
        """Return the path of the named output in this run's directory."""
        return f"{self.folder}/{output_name}"

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        """Record the start and end times of the enclosed phase."""
        self.phases[name] = {"started_at": now()}
        try:
            yield
        finally:
            self.phases[name]["ended_at"] = now()

    def record(
        self,
        phase: str,
        name: str,
        output_count: int,
        input_count: int | None = None,
        **details,
    ):
        """Record the row counts of an operation."""
        self.operations.append(
            OperationMetrics(phase, name, output_count, input_count, details)
        )

    def warn(self, message: str) -> None:
        """Log and record a warning about a recoverable problem."""
        logger.warning("%s: %s", self.provider, message)
        self.warnings.append(message)

    def error(self, message: str) -> None:
        """Log and record an error, whether or not it is fatal."""
        logger.error("%s: %s", self.provider, message)
        self.errors.append(message)

    def output_count(self, name: str) -> int:
        """Return the output row count of a recorded operation."""
        return next(step.output_count for step in self.operations if step.name == name)

    def total(self, phase: str) -> int:
        """Return the total output row count of all operations in a phase."""
        return sum(step.output_count for step in self.operations if step.phase == phase)

    def _operations_and_totals(self) -> list[OperationMetrics]:
        return [
            *self.operations,
            OperationMetrics("total", "total_extracted", self.total("extract")),
            OperationMetrics("total", "total_loaded", self.total("load")),
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per operation, followed by the totals."""
        rows = [
            (
                step.phase,
                step.name,
                step.input_count,
                step.output_count,
                step.removed_count,
                step.removal_rate,
                step.details.get("parents_kept"),
            )
            for step in self._operations_and_totals()
        ]
        return create_small_df(spark, rows, _OPERATIONS_SCHEMA)

    def to_document(self) -> dict:
        """Return the log as the dict written to ``metrics.json``."""
        ended_at = now()
        return {
            "provider": self.provider,
            "library_version": __version__,
            "status": self.status,
            "started_at": self.started_at,
            "ended_at": ended_at,
            "duration_seconds": (ended_at - self.started_at).total_seconds(),
            "phases": self.phases,
            "operations": [
                {
                    **asdict(step),
                    "removed_count": step.removed_count,
                    "removal_rate": step.removal_rate,
                }
                for step in self._operations_and_totals()
            ],
            "error_count": len(self.errors),
            "errors": self.errors,
            "warning_count": len(self.warnings),
            "warnings": self.warnings,
        }


@dataclass(frozen=True)
class CompletedRun:
    """A run that finished writing all of its outputs."""

    folder: str
    started_at: datetime
    ended_at: datetime


def _list_runs(storage: Storage, output_dir: str) -> dict[int, str]:
    """Return a job's run directories, keyed by run number."""
    matches = [_RUN_FOLDER.fullmatch(entry.name) for entry in storage.list(output_dir)]
    return {int(match[1]): f"{output_dir}/{match[0]}" for match in matches if match}


@contextmanager
def logged_run(
    spark: SparkSession, output_dir: str, provider: str = "main"
) -> Iterator[RunLog]:
    """Start a job's next run and yield its log, which is published on exit even if the run fails."""
    storage = Storage(spark)
    log = RunLog(
        f"{output_dir}/run-{max(_list_runs(storage, output_dir), default=0) + 1:06d}",
        provider,
    )
    storage.make_folder(log.folder)
    try:
        yield log
        log.status = "completed"
    except BaseException as exc:
        log.status = "failed"
        log.error(str(exc) or type(exc).__name__)
        raise
    finally:
        storage.publish_json(log.path(_LOG_NAME), log.to_document())


def get_latest_run(spark: SparkSession, output_dir: str) -> CompletedRun | None:
    """Return a job's latest completed run, or None if no run has completed."""
    storage = Storage(spark)
    for _, run_dir in sorted(_list_runs(storage, output_dir).items(), reverse=True):
        if storage.exists(f"{run_dir}/{_LOG_NAME}"):
            log = storage.read_json(f"{run_dir}/{_LOG_NAME}")
            if log["status"] == "completed":
                return CompletedRun(
                    run_dir,
                    *(
                        datetime.fromisoformat(log[key])
                        for key in ("started_at", "ended_at")
                    ),
                )
    return None


def get_latest_output_path(
    spark: SparkSession, output_dir: str, output_name: str
) -> str:
    """Return an output's path in the latest completed run. Raise FileNotFoundError if no run has completed."""
    run = get_latest_run(spark, output_dir)
    if run is None:
        raise FileNotFoundError(
            f"{output_dir} holds no completed run, so there are no {output_name}"
        )
    return f"{run.folder}/{output_name}"
