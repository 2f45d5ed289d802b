import zlib
from collections import Counter
from itertools import accumulate

import pytest
import xxhash

from reelwright.llm.queries import balanced_shards
from reelwright.llm.sharding import assign_shards, compute_key_ranges, write_shards
from tests.llm.support import (
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)

SKEWED_ROWS = [(n, generate_text(0 if n % 3 == 0 else n, 30)) for n in range(6000)]


def check_and_get_shard_sizes(assignments: list) -> Counter:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    sizes, slots_by_shard = Counter(), {}
    for row in assignments:
        sizes[row.shard] += row.size
        slots_by_shard.setdefault(row.shard, []).append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_splits_skewed_key_across_shards(spark):
    docs = documents(spark, SKEWED_ROWS)
    ranges = compute_key_ranges(docs, 8, 8)
    assert (
        ranges.rows.sum() == 6000 and ranges.sizes.max() <= 2 * ranges.sizes.sum() / 64
    )
    sizes = check_and_get_shard_sizes(assign_shards(docs, 8).collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )


def test_shards_match_hash_order_split_by_cumulative_size(spark):
    rows = [(n, generate_text(n, 5 + n % 40)) for n in range(3000)]
    rows.sort(key=lambda row: xxhash.xxh64_intdigest(row[1].encode(), seed=42))
    cumulative_sizes = list(accumulate(len(text.encode()) + 1 for _, text in rows))
    assignments = sorted(
        assign_shards(documents(spark, rows), 4).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.doc_id for row in assignments] == [doc_id for doc_id, _ in rows]
    # Only a document at one of the three shard boundaries may be assigned to the adjacent shard.
    assert (
        sum(
            row.shard != (end - 1) * 4 // cumulative_sizes[-1]
            for row, end in zip(assignments, cumulative_sizes, strict=True)
        )
        <= 3
    )


def test_small_duplicate_groups_stay_in_one_shard(spark):
    assignments = assign_shards(
        documents(spark, [(n, generate_text(n // 2, 10)) for n in range(4000)]), 4, 8
    ).collect()
    assert len({(row.doc_id // 2, row.shard) for row in assignments}) == 2000


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_assigns_every_row_exactly_once(spark, rows):
    assignments = assign_shards(documents(spark, rows), 4).collect()
    assert set(check_and_get_shard_sizes(assignments)) <= {0, 1, 2, 3}
    expected = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.size) for row in assignments) == expected


def test_written_shards_preserve_all_rows_and_columns(spark, tmp_path):
    docs = documents(spark, SKEWED_ROWS[:200])
    write_shards(docs, f"{tmp_path}/shards", 3)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert count_rows(
        spark.read.parquet(f"{tmp_path}/shards"), "document.*"
    ) == count_rows(docs, "*")


def test_query_balances_shards_to_within_one_document(spark, sample_dir):
    assignments = balanced_shards(spark, sample_dir).collect()
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    assert {row.doc_id: row.text_crc32 for row in assignments} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    sizes = check_and_get_shard_sizes(assignments)
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max_doc_size for shard in range(16)
    )
