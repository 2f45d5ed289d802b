from collections import Counter

import pytest

import corpus_pipeline
from reelwright.llm import corpus, simhash
from reelwright.llm.bpe import decode_documents
from reelwright.llm.queries import load_standard_vocabulary
from reelwright.llm.tables import TABLE_SCHEMAS
from reelwright.runtime.staging import materialize, create_small_df
from tests.llm.support import (
    SYLLABLES,
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    capture_staged_plans,
)
from tests.support import measure_shuffle_bytes, session_settings

CLEAN_ROWS = [
    (100 + n, generate_text(100 + n, 300, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 8)
]
BENCHMARK_ITEM = generate_text(900, 30)


def to_document_rows(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], TABLE_SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_drops_bad_documents_and_tokenizes_clean_ones(spark, tables):
    long_text = generate_text(901, 5000)
    bad_rows = [
        (1, "12345 !!!", "en"),
        (2, CLEAN_ROWS[0][1].replace(" ", "", 3), "en"),
        (201, long_text + " appendix", "en"),
        (
            4,
            f"{generate_text(902)} {BENCHMARK_ITEM.upper()} {generate_text(903)}",
            "en",
        ),
    ]
    valid_rows = [*CLEAN_ROWS, (200, long_text, None)]
    create_small_df(
        spark, to_document_rows(valid_rows + bad_rows), TABLE_SCHEMAS["documents"]
    ).write.parquet(f"{tables}/documents.parquet")
    corpus_pipeline.main([tables, f"{tables}/tokens"])
    decoded_df = decode_documents(
        spark.read.parquet(f"{tables}/tokens"), load_standard_vocabulary()
    )
    assert count_rows(decoded_df, "*") == Counter(row[:2] for row in valid_rows)


@pytest.mark.parametrize(
    "rows",
    [
        [
            *CLEAN_ROWS,
            *((*row, None) for row in make_edge_case_rows()[:13] if row[0] != 4),
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_every_stage_handles_edge_cases_and_returns_expected_columns(
    spark, tables, rows
):
    docs, ids_per_stage = (
        documents(spark, to_document_rows(rows), TABLE_SCHEMAS["documents"]),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs = docs.columns, materialize(
            stage(spark, docs, tables), name
        )
        assert docs.columns == (
            ["doc_id", "token_ids", "n_tokens"]
            if name == "bpe_encoding"
            else input_columns
        )
        ids_per_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    expected_edge_case_ids = [
        [5, 5, 5, None, None, -6, 7, 8],
        [5, None, -6, 7, 8],
        *[[5, None, -6, 7]] * 3,
    ]
    assert ids_per_stage == [
        Counter([*ids, *(row[0] for row in CLEAN_ROWS)] if rows else [])
        for ids in expected_edge_case_ids
    ]


def test_language_filter_keeps_clean_documents_in_unlabelled_corpus(
    spark, tables, caplog
):
    rows = [
        (doc_id, text, None)
        for doc_id, text, _ in [*CLEAN_ROWS, (1, "12345", None), (2, None, None)]
    ]
    docs = documents(spark, to_document_rows(rows), TABLE_SCHEMAS["documents"])
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, tables)
    assert (
        count_rows(filtered_df, "doc_id") == Counter(row[:1] for row in CLEAN_ROWS)
        and "language label" in caplog.text
    )


@pytest.mark.parametrize(
    "most_keys", [10, 0], ids=["few copies", "too many to broadcast"]
)
def test_exact_deduplication_shuffles_documents_only_above_broadcast_limit(
    spark, tables, monkeypatch, most_keys
):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", most_keys)
    docs = materialize(
        create_small_df(
            spark,
            to_document_rows([*CLEAN_ROWS, (999, *CLEAN_ROWS[0][1:])]),
            TABLE_SCHEMAS["documents"],
        ),
        "docs",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = corpus_pipeline.keep_one_of_equal_texts(spark, docs, tables)
        assert (measure_shuffle_bytes(spark, deduplicated_df) == 0) == (most_keys > 0)
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in CLEAN_ROWS
    )


def test_near_deduplication_does_not_broadcast_lsh_keys(spark, tables, monkeypatch):
    plans = capture_staged_plans(monkeypatch, simhash)
    rows = to_document_rows(
        [
            (1, "one two three", "en"),
            (2, "One Two Three", "en"),
            (3, BENCHMARK_ITEM, "en"),
        ]
    )
    deduplicated_df = corpus_pipeline.keep_one_of_similar_texts(
        spark, create_small_df(spark, rows, TABLE_SCHEMAS["documents"]), tables
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert "Broadcast" not in plans["fuzzy-buckets"]
