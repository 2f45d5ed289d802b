"""Evaluate the trained models on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from reelwright.learning import genres, naive_bayes, title_matcher
from reelwright.learning.confidence import fit_confidence_weights, learned_confidence
from reelwright.learning.cross_fit import CrossFittedModel
from reelwright.learning.lexicon import get_bilingual_titles
from reelwright.learning.naive_bayes import WORD_BUCKETS, NaiveBayes
from reelwright.queries import learned, search_sql
from reelwright.runtime.staging import create_small_df
from reelwright.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_latest_run_dir,
    read_json,
    records,
    query_rows,
    table,
    values,
)


@pytest.fixture
def catalog(spark, sample_dir):
    return read_table(spark, sample_dir, "provider_catalog")


@pytest.fixture
def index(spark, sample_dir):
    return read_table(spark, sample_dir, "title_index")


def test_title_matcher_outperforms_fixed_rule_and_is_calibrated(
    spark, sample_dir, catalog, index, tmp_path
):
    predictions = title_matcher.run_title_matcher(catalog, index, str(tmp_path))
    examples = [
        row
        for row in query_rows(sample_dir, search_sql.LABELLED_MATCHES)
        if row["content_type"] == "movie"
    ]
    labelled = predictions.filter("label_id IS NOT NULL").collect()
    predicted_rows = [row for row in labelled if row.predicted_id]
    num_correct = sum(row.predicted_id == row.label_id for row in predicted_rows)
    num_correct_by_rule = sum(row["match_id"] == row["known_id"] for row in examples)

    assert len(labelled) == len(examples) >= 200 and num_correct > num_correct_by_rule
    assert np.mean([row.probability for row in predicted_rows]) == pytest.approx(
        num_correct / len(predicted_rows), abs=0.05
    )
    report = read_json(get_latest_run_dir(tmp_path) / "accuracy.json")
    assert report["model_accuracy"] == pytest.approx(num_correct / len(examples))
    assert report["fixed_rule_accuracy"] == pytest.approx(
        num_correct_by_rule / len(examples)
    )

    movies = title_matcher.titled_movies(catalog, index)
    model = CrossFittedModel.load(spark, f"{get_latest_run_dir(tmp_path)}/model")
    reloaded_predictions = title_matcher.predict_ids(
        movies, title_matcher.build_candidate_features(movies, index), model
    )
    assert_same_rows(records(reloaded_predictions), records(predictions))


def test_confidence_weights_minimise_regularised_loss(
    spark, sample_dir, catalog, index, tmp_path
):
    examples = [
        row
        for row in query_rows(sample_dir, search_sql.LABELLED_MATCHES)
        if row["match_id"]
    ]
    x = np.array(
        [[1, row["similarity"], row["has_year"], row["tied"]] for row in examples],
        dtype=float,
    )
    y = np.array([row["match_id"] == row["known_id"] for row in examples], dtype=float)
    expected_weights = np.zeros(4)
    penalty = np.diag([0.0, 1, 1, 1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ expected_weights))
        expected_weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty,
            x.T @ (p - y) + penalty @ expected_weights,
        )

    fitted = fit_confidence_weights(
        catalog, index, f"{tmp_path}/weights.json"
    ).collect()
    assert [row.feature for row in fitted] == [
        "intercept",
        "similarity",
        "has_year",
        "tied",
    ]
    assert [row.weight for row in fitted] == pytest.approx(expected_weights, abs=1e-3)
    assert {(row.examples, row.positives) for row in fitted} == {(len(y), y.sum())}

    schema = "similarity double, entry struct<start_year: int>, tied boolean"
    match_df = create_small_df(spark, [(0.8, (1999,), False)], schema)
    (confidence,) = match_df.select(
        learned_confidence(spark, f"{tmp_path}/weights.json")
    ).first()
    assert confidence == pytest.approx(
        1 / (1 + np.exp(-expected_weights @ [1, 0.8, 1, 0])), abs=1e-3
    )


def test_genre_model_outperforms_majority_class_baseline(spark, catalog, tmp_path):
    predictions = genres.run_genre_fill(catalog, str(tmp_path))
    rows = predictions.collect()
    label_counts = Counter(row.label for row in rows if row.label)
    assert all(
        row.predicted_genre in label_counts and 0 < row.probability <= 1 for row in rows
    )
    num_correct = sum(row.label == row.predicted_genre for row in rows)
    assert (num_correct - max(label_counts.values())) / label_counts.total() > 0.2
    assert (
        dict(
            values(
                spark.read.json(f"{get_latest_run_dir(tmp_path)}/accuracy"),
                "genre",
                "examples",
            )
        )
        == label_counts
    )

    reloaded_predictions = genres.predict_genres(
        catalog, NaiveBayes.load(spark, f"{get_latest_run_dir(tmp_path)}/model")
    )
    assert_same_rows(records(reloaded_predictions), records(predictions))


@pytest.mark.parametrize(
    ("series_of_comedy", "expected"),
    [
        ("s2", [("comedy", "drama"), ("drama", "comedy")]),
        ("s1", [("comedy", None), ("drama", None)]),
    ],
)
def test_no_label_leakage_within_series(spark, series_of_comedy, expected):
    listings = [
        {"serial_parent_id": "s1", "genre": "drama", "plot": "tears"},
        {"serial_parent_id": series_of_comedy, "genre": " comedy ", "plot": "laughter"},
        {"genre": "drama, comedy", "plot": "..."},
        {"genre": "horror", "plot": "NAN"},
    ]
    catalog = table(spark, "provider_catalog", listings)
    unlabelled, *labelled = values(
        genres.predict_genres(catalog, genres.train_genre_model(catalog)),
        "label",
        "predicted_genre",
    )
    assert labelled == expected and unlabelled[1] in ("comedy", "drama")


def test_multi_pass_scoring_matches_reference_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(naive_bayes, "LABELS_PER_PASS", 2)
    rng = random.Random(1)
    rows = [
        (n, rng.choice([*"vwxyz", None]), str(n), rng.choices("abcdefg", k=n % 6))
        for n in range(90)
    ]
    df = create_small_df(
        spark, rows, "row_no long, label string, group string, words array<string>"
    )
    predictions = {row.row_no: row for row in NaiveBayes.fit(df).predict(df).collect()}
    examples = {
        label: [words for _, row_label, _, words in rows if row_label == label]
        for label in "vwxyz"
    }
    word_counts = {label: Counter(sum(texts, [])) for label, texts in examples.items()}
    for row_no, _, _, words in (row for row in rows if row[1] is None):
        scores = {
            label: len(examples[label])
            * np.prod([(n[w] + 0.3) / (n.total() + 0.3 * WORD_BUCKETS) for w in words])
            for label, n in word_counts.items()
        }
        assert scores[predictions[row_no].predicted] / max(
            scores.values()
        ) == pytest.approx(1)
        assert predictions[row_no].probability == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )


def test_predicts_rarest_of_many_genres(spark):
    listings = [
        {"genre": f"genre {n}", "plot": f"word{n}"}
        for n in range(205)
        for _ in range(12)
    ]
    listings += [{"genre": "western", "plot": "saloon sheriff duel"}] * 9 + [
        {"plot": "saloon sheriff duel"}
    ]
    catalog = table(spark, "provider_catalog", listings)
    predictions = genres.predict_genres(catalog, genres.train_genre_model(catalog))
    assert values(predictions.filter("label IS NULL"), "predicted_genre") == ["western"]


def test_lexicon_selects_translation_with_highest_dice_score(
    spark, sample_dir, catalog
):
    pairs = [
        [set(title.lower().split()) for title in row]
        for row in set(get_bilingual_titles(catalog).collect())
    ]
    fa_counts, en_counts = (
        Counter(word for pair in pairs for word in pair[side]) for side in (0, 1)
    )
    cooccurrences = Counter(
        (fa, en) for titles in pairs for fa in titles[0] for en in titles[1]
    )
    lexicon = learned.learned_title_lexicon(spark, sample_dir).collect()

    assert {row.word: row.support for row in lexicon} == {
        word: n for word, n in fa_counts.items() if n >= 5
    }
    for word, support, english_word, probability in lexicon:
        dice_scores = {
            en: 2 * n / (support + en_counts[en])
            for (fa, en), n in cooccurrences.items()
            if fa == word
        }
        assert (
            dice_scores[english_word] == max(dice_scores.values())
            and 0 < probability <= 1
        )
