"""An equi-join for keys that are skewed on both sides.

Adaptive query execution (AQE) detects skew from a task's input size, so it misses keys where a few thousand rows per
side produce millions of pairs in one task. This join first counts the pairs per key and splits each hot key into a
grid: left rows are hashed to grid rows, right rows to grid columns, and each is replicated along the other dimension.
Every pair is then produced in exactly one cell (the fragment-and-replicate join of Stamos and Young, 1993).
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.runtime.staging import materialize

# Keys with at most this many pairs are never split.
SMALLEST_CELL = 1 << 14
# Above this many pairs per task, the join uses more tasks than the session's shuffle partition count.
PAIRS_PER_TASK = 1 << 26
_MOST_TASKS = 1 << 17
_CELLS_PER_TASK = 4


def _find_hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return row and pair counts for keys with more than ``SMALLEST_CELL`` pairs. An unmatched row is one pair."""
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    counts = F.expr("greatest(count_if(_is_left), 1) AS _lefts"), F.expr(
        "greatest(count_if(!_is_left), 1) AS _rights"
    )
    key_counts = (
        tagged_keys.groupBy(*on)
        .agg(*counts)
        .selectExpr("*", "double(_lefts) * _rights AS _pairs")
    )
    return materialize(key_counts.filter(F.col("_pairs") > SMALLEST_CELL), "hot-keys")


def _compute_grid_sizes(
    hot_keys: DataFrame, on: Sequence[str], pairs_per_cell: float
) -> DataFrame:
    """Compute grid dimensions for keys exceeding ``pairs_per_cell``, using square cells to minimise replication."""
    num_cells = F.ceil(F.col("_pairs") / pairs_per_cell)
    height = F.least(
        F.ceil(F.sqrt(num_cells * F.col("_lefts") / F.col("_rights"))), num_cells
    )
    keys_to_split = hot_keys.filter(F.col("_pairs") > pairs_per_cell)
    return keys_to_split.select(
        *on, height.alias("_height"), F.ceil(num_cells / height).alias("_width")
    )


def _replicate_to_cells(
    rows: DataFrame, grids: DataFrame, on: Sequence[str], num_tasks: int, is_left: bool
) -> DataFrame:
    """Replicate each row to its grid cells and repartition, assigning each key's cells to tasks round-robin."""
    hash_dim, replica_dim = ("_height", "_width") if is_left else ("_width", "_height")
    # The broadcast is bounded: there are at most num_tasks * _CELLS_PER_TASK split keys.
    with_grid = rows.join(F.broadcast(grids), list(on), "left").fillna(
        1, ["_height", "_width"]
    )
    bucket = F.pmod(F.xxhash64(*rows.columns), hash_dim)
    with_grid = with_grid.select(
        "*",
        bucket.alias("_own"),
        F.explode(F.sequence(F.lit(0), F.col(replica_dim) - 1)).alias("_other"),
    )
    cell_id = F.expr("_own * _width + _other" if is_left else "_other * _width + _own")
    task_id = F.pmod(F.hash(*on) + cell_id, F.lit(num_tasks)).cast("int")
    return with_grid.select(
        *rows.columns, cell_id.alias("_cell"), task_id.alias("_task")
    ).repartitionById(num_tasks, "_task")


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on the columns ``on``, distributing each hot key's pairs evenly across tasks.

    Null keys never match. Each side is read twice, the first time only for its keys. Rows are distributed by a hash of
    all columns, so task retries are deterministic. A key's rows must therefore differ (e.g. by id) to be spread out.
    """
    left, right = (
        side.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
        for side in (left, right)
    )
    if any(left.schema[name].dataType != right.schema[name].dataType for name in on):
        raise ValueError(
            "The keys of a grid join must have the same types on both sides"
        )
    hot_keys = _find_hot_keys(left, right, on)
    num_hot_pairs = hot_keys.agg(F.sum("_pairs")).first()[0]
    if num_hot_pairs is None:
        return left.join(right, list(on))
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        shuffle_partitions, min(ceil(num_hot_pairs / PAIRS_PER_TASK), _MOST_TASKS)
    )
    grids = _compute_grid_sizes(
        hot_keys, on, max(num_hot_pairs / (num_tasks * _CELLS_PER_TASK), SMALLEST_CELL)
    )
    left_cells = _replicate_to_cells(left, grids, on, num_tasks, is_left=True)
    right_cells = _replicate_to_cells(right, grids, on, num_tasks, is_left=False)
    return left_cells.join(right_cells.hint("merge"), ["_task", "_cell", *on]).drop(
        "_task", "_cell"
    )
