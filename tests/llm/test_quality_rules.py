"""Test that the compiled quality rules match a Python reference, use no UDFs and reject low-quality text."""

import random
import re
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from reelwright.llm.quality_rules import (
    DEFAULT_RULES,
    METRICS,
    STOP_WORDS,
    Rule,
    apply_quality_rules,
    filter_by_quality_rules,
)
from reelwright.llm.queries import rule_verdicts
from reelwright.llm.queries_sql import RULE_VERDICTS
from reelwright.llm.tables import scan_corpus_table
from tests.llm.support import (
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)

WHITESPACE_CHARS = " \t\n\v\f\r"


def reference_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(f"[^{WHITESPACE_CHARS}]+", text)
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE_CHARS)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": sum(char.isupper() for char in text),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_stop_words": sum(
            word.lower().strip(".,;:!?\"'()") in STOP_WORDS for word in words
        ),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(
            line.strip(WHITESPACE_CHARS)[0] in "-*•‣◦▪" for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.strip(WHITESPACE_CHARS).endswith(("...", "…")) for line in lines
        ),
    }


def reference_failures(metrics: dict[str, int]) -> list[str]:
    def is_violated(rule: Rule) -> bool:
        value = metrics[rule.measure]
        denominator = metrics[rule.per] if rule.per else 1
        below_min = (
            rule.least is not None and value < Fraction(str(rule.least)) * denominator
        )
        return (
            below_min
            or rule.most is not None
            and value > Fraction(str(rule.most)) * denominator
        )

    return [rule.name for rule in DEFAULT_RULES if is_violated(rule)]


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "b ",
        "a b ",
        "a\x01 ",
        "1 ",
        "The, ",
        "\n",
        "\r\n",
        "\n- ",
        "...\n",
        "#",
        "É",
        " ",
        "\t",
        "😀 ",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 90))))
        for n in range(600)
    ]
    expected = Counter()
    for doc_id, text in rows:
        metrics = reference_measures(text)
        expected[
            doc_id,
            *metrics.values(),
            ",".join(reference_failures(metrics)),
            not reference_failures(metrics),
        ] += 1
    result_df = apply_quality_rules(documents(spark, rows))
    assert (
        count_rows(
            result_df.selectExpr(
                "doc_id", *METRICS, "array_join(failed_rules, ',')", "kept"
            ),
            "*",
        )
        == expected
    )


def test_query_matches_reference_and_agrees_with_labels(spark, sample_dir):
    results = {row.doc_id: row for row in rule_verdicts(spark, sample_dir).collect()}
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        metrics, row = reference_measures(text), results[doc_id]
        assert all(
            row[name] == metrics[name] for name in row.asDict().keys() & metrics.keys()
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert (row.kept, row.failed_rules) == (
            not reference_failures(metrics),
            ",".join(reference_failures(metrics)),
        )
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, results[doc_id].kept)
        for doc_id, quality in labels
        if not results[doc_id].base_failed
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )


def test_query_matches_duckdb_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        assert count_rows(rule_verdicts(spark, sample_dir), "*") == Counter(
            conn.sql(RULE_VERDICTS).fetchall()
        )


def test_rule_bounds_are_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", least=0.1, most=0.3)]
    rows = [(n, "#" * n + "w " * 10) for n in range(5)]
    assert count_rows(
        filter_by_quality_rules(documents(spark, rows), rules), "doc_id"
    ) == Counter([(1,), (2,), (3,)])


def test_filter_preserves_columns_and_duplicate_rows(spark):
    valid_text = " the ".join(generate_text(seed, 5) for seed in range(20))
    docs = documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text),
            (2, None),
            (3, valid_text.upper()),
        ],
    )
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns and count_rows(
        filtered_df, "doc_id"
    ) == Counter([(1,), (1,), (None,)])
    assert filter_by_quality_rules(docs, rules=[], stop_words=[]).count() == 5
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_plan_is_projection_only_and_splits_each_text_once(spark, sample_dir):
    result_df = apply_quality_rules(scan_corpus_table(spark, sample_dir, "documents"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange|Generate", plan)
    assert plan.count("make_valid_utf8") + plan.count("makeValid") == 1


@pytest.mark.parametrize(
    "fields", [{"measure": "n_typos", "most": 1}, {"measure": "n_words"}]
)
def test_rejects_invalid_rule(fields):
    with pytest.raises(ValueError, match="faulty"):
        Rule("faulty", **fields)
