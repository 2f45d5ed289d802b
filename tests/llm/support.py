"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.runtime.staging import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "sch ein ung ge be ie ch keit ü ß pf tz".split(),
    "fr": "eau oi ou é è ç que tre ier aux le ment".split(),
}
# The operators' internal and output column names, added to inputs to test for name collisions.
COLLIDING_COLUMN_NAMES = "row row_key key size count group block kept shard slot score variant places host fingerprint _hash".split()


def generate_text(
    seed: int, num_words: int = 60, syllables: list[str] = SYLLABLES["en"]
) -> str:
    """Generate a text of random words built from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering nulls, empty and very long texts, ties, duplicate IDs and duplicate rows."""
    long_text = generate_text(1, 200_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "x"),
        (5, generate_text(2)),
        (5, generate_text(2)),
        (5, generate_text(3)),
        (None, generate_text(3)),
        (None, generate_text(4)),
        (None, None),
        (-6, generate_text(2)),
        (7, long_text),
        (8, long_text[:700_000] + " différent " + long_text[700_000:]),
        (9, "Ünïcödé 字漢 😀 \x00 " * 20),
        (10, "a" * 5000),
        (2**62, "a" * 70),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    return (
        create_small_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra")))
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the selected columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read a sample table without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def capture_staged_plans(monkeypatch, module) -> dict[str, str]:
    """Patch the module's `materialize` to capture each DataFrame's physical plan, keyed by purpose."""
    plans, materialize = {}, module.materialize

    def materialize_spy(df, purpose: str):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans
