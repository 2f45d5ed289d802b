import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from reelwright.llm import kneser_ney
from reelwright.llm.kneser_ney import classify_quality, perplexities, train_ngram_model
from reelwright.llm.queries import document_quality
from reelwright.llm.tables import read_corpus_table
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)

SCHEMA = "doc_id long, text string, lang string"
REFERENCE_CORPUS = [
    (n, generate_text(n, 80, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(100, 130)
]
REFERENCE_CORPUS += [(1, None, None), (2, "", "en"), (3, "a", "en"), (None, "th", "en")]


def extract_ngrams(text: str, order: int) -> list[bytes]:
    padded = b"\xff" + text.encode() + b"\xff"
    return [padded[max(end - order, 0) : end] for end in range(2, len(padded) + 1)]


def reference_model(texts: list[str], order: int):
    """Build a dictionary-based modified Kneser-Ney probability function (Chen and Goodman)."""
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    for suffix in {
        ngram[start:] for ngram in counts for start in range(len(ngram) - 1)
    }:
        counts[suffix[1:]] += 1
    discounts = {}
    counts_by_context = defaultdict(list)
    for n in range(1, order + 1):
        count_freqs = Counter(
            count for ngram, count in counts.items() if len(ngram) == n
        )
        discounts[n] = [0, 0.5, 1, 1.5]
        if all(count_freqs[k] for k in (1, 2, 3, 4)):
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            estimates = [
                1 - 2 * y * count_freqs[2] / count_freqs[1],
                2 - 3 * y * count_freqs[3] / count_freqs[2],
                3 - 4 * y * count_freqs[4] / count_freqs[3],
            ]
            discounts[n] = [0, *estimates] if min(estimates) > 0 else discounts[n]
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discount[min(counts[ngram], 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(documents(spark, REFERENCE_CORPUS, SCHEMA))


def test_perplexities_match_reference_model(spark, model):
    probability = reference_model(
        [text for _, text, _ in REFERENCE_CORPUS if text], model.order
    )
    for context in (b"", b"\xff", b"th", b" the", b"qqqq"):
        assert sum(
            probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)
    for ngram, n, actual, _ in model.grams.collect():
        assert actual == pytest.approx(probability(ngram.to_bytes(n + 1)[1:]))

    texts = [text for _, text in make_edge_case_rows()] + [
        generate_text(100, 80),
        generate_text(9, 50, SYLLABLES["de"]),
    ]
    scored = perplexities(
        documents(spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA),
        model,
    ).collect()
    assert sorted(row.doc_id for row in scored) == list(range(len(texts)))
    for row in scored:
        log_probs = [
            math.log(probability(ngram))
            for ngram in extract_ngrams(texts[row.doc_id] or "", model.order)
        ]
        assert row.perplexity == (
            pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-5)
            if texts[row.doc_id]
            else None
        )


def test_lookup_requests_per_task_do_not_grow_with_corpus_size(
    spark, model, monkeypatch
):
    def score_corpus(num_docs: int) -> dict:
        docs = documents(
            spark, [(n, generate_text(n, 80), "en") for n in range(num_docs)], SCHEMA
        )
        return {
            row.doc_id: row.perplexity for row in perplexities(docs, model).collect()
        }

    def lookup_spy(requests, *args):
        max_group_sizes.append(
            requests.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_lookup(requests, *args)

    single_block_scores = score_corpus(400)
    max_group_sizes = []
    original_lookup = kneser_ney._answered
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 5000)
    monkeypatch.setattr(kneser_ney, "_answered", lookup_spy)
    assert len(score_corpus(50)) == 50 and score_corpus(400) == pytest.approx(
        single_block_scores
    )
    assert max_group_sizes == [2, 2]


def test_each_language_has_its_own_threshold(spark, model):
    clean = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for lang in ("en", "de")
        for n in range(18)
    ]
    # Synthetic low-quality documents: deliberately corrupted copies of clean ones.
    corrupted = [
        (-1, text.upper().replace(" ", "$$ "), lang) for _, text, lang in clean[::9]
    ]
    edge_cases = [
        (None, "zzz", None),
        (None, "zzz", None),
        (50, None, "en"),
        (51, "", "xx"),
    ]
    rows = classify_quality(
        documents(spark, clean + corrupted + edge_cases, SCHEMA),
        model,
        keep_quantile=0.9,
    ).collect()
    assert (
        Counter(row.doc_id for row in rows if not row.kept) == {-1: 4, 50: 1, 51: 1}
        and len(rows) == 44
    )
    for lang in ("en", "de", "und"):
        kept_rows = [row for row in rows if row.lang == lang and row.kept]
        assert kept_rows[0].threshold == pytest.approx(
            max(row.perplexity for row in kept_rows), rel=0.0011
        )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    uniform_model = train_ngram_model(empty_df, order=3)
    assert classify_quality(empty_df, uniform_model).collect() == []
    assert perplexities(
        documents(spark, [(1, "abc", "en")], SCHEMA), uniform_model
    ).first().perplexity == pytest.approx(256)


def test_keeps_high_quality_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    train_labels_df = read_corpus_table(spark, sample_dir, "labels").filter(
        "quality = 1 AND toxic = 0 AND doc_id % 2 = 0"
    )
    classified_df = classify_quality(
        docs, train_ngram_model(docs.join(train_labels_df, "doc_id", "left_semi"))
    )
    kept_by_id = {row.doc_id: row.kept for row in classified_df.collect()}
    held_out = [
        (doc_id, quality)
        for doc_id, quality in stored(sample_dir, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in held_out if quality]) > 0.95
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in held_out if not quality])
        < 0.6
    )


def test_query_drops_mostly_low_quality_documents(spark, sample_dir):
    kept_by_id = {
        row.doc_id: row.kept for row in document_quality(spark, sample_dir).collect()
    }
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    assert len(kept_by_id) == len(stored(sample_dir, "documents", "doc_id"))
    assert np.mean([kept_by_id[doc_id] for doc_id, quality in labels if quality]) > 0.95
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if not quality]) < 0.6
    )
