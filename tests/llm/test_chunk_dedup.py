import hashlib
import re
from collections import Counter

import duckdb
import pytest

from reelwright.llm.chunk_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    resolve_chunk_collisions,
)
from reelwright.llm.queries import exact_duplicate_groups
from reelwright.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import count_rows, documents, make_edge_case_rows, generate_text

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = Counter()
    for text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member[2], members[0][2], len(members), rank == 0, digest)
            for rank, member in enumerate(members)
        )
    return expected


def test_chunks_cover_text_and_are_stable_after_insertion():
    text = generate_text(0, 20_000).encode()
    config = ChunkingConfig()
    chunks = config.chunks(text)
    shifted_chunks = config.chunks(b"inserted" + text)
    assert b"".join(chunks) == text
    assert all(
        config.min_bytes <= len(chunk) <= config.max_bytes for chunk in chunks[:-1]
    )
    assert len(set(chunks) - set(shifted_chunks)) <= 2 < len(chunks) / 20


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = documents(
        spark, [(1, "ab c"), (3, "a b\tc"), (2, "a\nb c"), (4, "ab c"), (5, "AB C")]
    )
    assert count_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    ) == Counter([(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_matches_brute_force(spark, rows):
    docs_df = documents(spark, rows)
    expected = brute_force_dedup(rows)
    assert count_rows(find_exact_duplicates(docs_df), *COLUMNS) == expected
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in expected.elements() if row[3]
    )


def test_detects_chunk_id_collisions_and_respects_chunk_order(spark):
    short_id_config = ChunkingConfig(min_bytes=20, max_bytes=20, id_bytes=1)
    rows = [
        *((n, f"{n:020}") for n in range(300)),
        (300, "a" * 20 + "b" * 20),
        (301, "b" * 20 + "a" * 20),
    ]
    docs_df = documents(spark, rows)
    assert resolve_chunk_collisions(docs_df, short_id_config).id_bytes > 1
    assert count_rows(
        find_exact_duplicates(docs_df, short_id_config), *COLUMNS
    ) == brute_force_dedup(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = Counter(connection.execute(EXACT_DUPLICATE_GROUPS).fetchall())
    assert count_rows(exact_duplicate_groups(spark, sample_dir), *COLUMNS) == expected
