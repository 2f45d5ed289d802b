"""Skew-resistant per-key aggregations, joins and filters."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.runtime.staging import materialize

# Number of 64-bit rows per scope in a bitmap filter.
_SIEVE_ROWS = 1 << 16
# Number of 64-bit words per Bloom filter row. With _SIEVE_ROWS rows, the base size is 4 MB.
_FILTER_WORDS = 8
# The Bloom filter grows by 4 MB per _KEYS_PER_FILTER expected keys, up to _LARGEST_FILTER times its base size.
_KEYS_PER_FILTER, _LARGEST_FILTER = 1 << 21, 4


def _listed(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by string keys and compute string or struct aggregates.

    Spark uses sort-based aggregation for these types. Prepending the key hash reduces nearly every comparison
    to a single integer comparison, even if the first key has only two values or all keys share a prefix.
    """
    return (
        rows.groupBy(F.expr(f"hash({_listed(keys)}) AS _hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str = "row_no",
    count_as: str | None = None,
) -> DataFrame:
    """Keep each key's row with the lowest ``order``, and count the key's rows if ``count_as`` is given.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _one_per_key(rows, keys, F.min_by, order, count_as)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    count_as: str | None = None,
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the row with the highest ``order``."""
    return _one_per_key(rows, keys, F.max_by, order, count_as)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order: Column | str,
    count_as: str | None,
) -> DataFrame:
    values = F.expr(
        f"struct({_listed(name for name in rows.columns if name not in keys)})"
    )
    counts = [F.count("*").alias(count_as)] if count_as else []
    deduplicated = aggregate_by(
        rows, keys, agg_func(values, order).alias("_picked"), *counts
    )
    return deduplicated.selectExpr(
        *keys, "_picked.*", *([count_as] if count_as else [])
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the top ``limit`` rows per key and number them in a ``rank`` column.

    Spark also applies a small row-number limit before the shuffle, so each task shuffles at
    most ``limit`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(F.hash(*keys), *keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key. Null keys never match.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits the skewed
    partitions of ``rows`` across tasks. Splitting requires both sides to be shuffled for this specific
    join, which is not the case if the table was just grouped by the join key. Also joining on the key's
    hash forces those shuffles, and lets the sort compare integers instead of strings.
    """
    key_aliases = {name: f"_key{i}" for i, name in enumerate(on)}
    conditions = [
        f"hash({_listed(key_aliases)}) = hash({_listed(key_aliases.values())})"
    ]
    conditions += [f"`{name}` = {alias}" for name, alias in key_aliases.items()]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def bitmap_filter_capacity() -> int:
    """Return the key count at which :func:`prefilter_by_bitmap` has a false positive rate of about 20%."""
    return _SIEVE_ROWS * 16


def prefilter_by_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop most ``rows`` whose ``key`` is not in ``wanted``, without shuffling them. Matching rows are always kept.

    Keys are hashed into one fixed-size bitmap per value of the low-cardinality ``scope``, so the broadcast is
    bounded regardless of data volume. Beyond a few million keys, the filter stays correct but is no longer selective.
    """
    bucket_expr = f"hash({_listed(scope) or 0}) * {_SIEVE_ROWS}L + pmod(shiftright(hash(`{key}`), 6), {_SIEVE_ROWS}) AS _cell"
    bitmask = f"shiftleft(1L, hash(`{key}`) & 63)"
    bitmap = wanted.groupBy(F.expr(bucket_expr)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = rows.selectExpr("*", bucket_expr).join(F.broadcast(bitmap), "_cell")
    return probed.filter(f"_bits & {bitmask} != 0").select(*rows.columns)


def flag_possible_matches(
    rows: DataFrame, wanted: DataFrame, key: str, flag_col: str, expected_keys: int = 0
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if ``key`` is not in ``wanted``, without shuffling ``rows``.

    Null keys never match. Uses a 4 MB Bloom filter, so the broadcast is bounded regardless of data volume.
    The false positive rate is about 3% at three million keys and a third at fifteen million. If ``expected_keys``
    is in the millions, the filter grows to at most 16 MB, which holds four times as many keys.
    """
    key_hash = f"xxhash64(`{key}`)"
    num_buckets = _SIEVE_ROWS * min(
        1 + expected_keys // _KEYS_PER_FILTER, _LARGEST_FILTER
    )
    bucket_expr = f"pmod(shiftright({key_hash}, 32), {num_buckets}) AS _cell"
    word_index = f"int(pmod({key_hash}, {_FILTER_WORDS}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (8, 16)
    )
    word_aggs = ", ".join(
        f"bit_or(if(_word = {i}, _bits, 0L))" for i in range(_FILTER_WORDS)
    )
    key_bits = wanted.selectExpr(
        bucket_expr, f"{word_index} AS _word", f"{bitmask} AS _bits"
    )
    bloom_filter = key_bits.groupBy("_cell").agg(
        F.expr(f"array({word_aggs}) AS _words")
    )
    probed = rows.selectExpr("*", bucket_expr).join(
        F.broadcast(bloom_filter), "_cell", "left"
    )
    might_match = F.expr(
        f"`{key}` IS NOT NULL AND (~zeroifnull(_words[{word_index}]) & ({bitmask})) = 0"
    )
    return probed.withColumn(flag_col, might_match).drop("_cell", "_words")


def prefilter_by_bloom(
    rows: DataFrame, wanted: DataFrame, key: str, expected_keys: int = 0
) -> DataFrame:
    """Keep only the rows flagged by :func:`flag_possible_matches`, to reduce the shuffle in a subsequent join."""
    return (
        flag_possible_matches(rows, wanted, key, "_possible", expected_keys)
        .filter("_possible")
        .drop("_possible")
    )


def flag_certain_matches(
    rows: DataFrame, wanted: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for most ``rows`` whose ``key`` is in ``wanted``, and for no others.

    Only keys are shuffled. The false positives of one Bloom filter are added to a second, so a key that passes
    the first but not the second is a definite match.
    """
    wanted_keys = wanted.select(key).distinct().withColumn("_held", F.lit(True))
    # Avoid an anti join, which the optimizer would push below the Bloom filter.
    false_positives = lookup(
        prefilter_by_bloom(rows.select(key), wanted, key), wanted_keys, [key]
    ).filter("_held IS NULL")
    # Rehash the keys: with the first filter's hash, false positives would set the same bits as true matches.
    rehashed = F.xxhash64(key).alias("_rehashed")
    flagged = flag_possible_matches(rows, wanted, key, flag_col).select("*", rehashed)
    flagged = flag_possible_matches(
        flagged, false_positives.select(rehashed), "_rehashed", "_doubtful"
    )
    return flagged.withColumn(flag_col, F.col(flag_col) & ~F.col("_doubtful")).drop(
        "_rehashed", "_doubtful"
    )


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number following a total ``order``, either per ``within`` group or globally.

    Avoids sorting a whole group in one task: rows are range-partitioned, numbered within each partition, and
    offset by the preceding partitions' row counts. The only window over a whole group reads one row per partition.
    """
    partitioned = rows.repartitionByRange(*within, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_cols = [*within, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*within).orderBy("_range")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, offset.alias("_earlier"))
    )
    numbered = partitioned.withColumn(
        name, F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
    )
    position = F.col(name) + F.col("_earlier")
    return numbered.join(offsets, partition_cols, "left").select(
        *rows.columns, position.alias(name)
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by input bytes and would otherwise coalesce this work into a few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
