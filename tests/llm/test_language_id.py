import math
import random

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm.arrays import GOLDEN_RATIO_64
from reelwright.llm.language_id import (
    build_codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from reelwright.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    count_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(100, 140)
    ]
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text(3), None),
        (4, generate_text(4), "und"),
    ]
    return train_language_model(
        documents(spark, rows + invalid_rows, LABELLED_SCHEMA), sample_size=90
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 128])
def test_codewords_differ_in_at_least_half_of_their_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert distances.min() >= codewords.shape[1] / 2
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_distinguishes_similar_languages_and_corrects_bit_errors(spark):
    shared_syllables = [a + b for a in "bdkmnrst" for b in "aeiou"]
    languages = {
        f"l{n:02}": random.Random(n).sample(shared_syllables, 20) for n in range(12)
    }
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in languages.items()
        for n in range(30)
    ]
    model = train_language_model(documents(spark, rows, LABELLED_SCHEMA))
    held_out = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in languages.items()
        for n in range(100, 120)
    ]
    predicted = model.predict(pa.array([text for _, text in held_out]), 0.1).field(
        "lang_pred"
    )
    assert predicted.to_pylist() == [lang for lang, _ in held_out]

    margins = 3.0 * model.code
    margins[:, :3] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(12))


def reference_prediction(model, text: str) -> tuple[str, float]:
    """Predict the language by summing each classifier's n-gram weights and scoring every codeword."""
    data = b"".join(
        char.encode() if char.isalpha() else bytes(len(char.encode()))
        for char in text.lower()
    )
    padded = bytes(4) + data + bytes(4)
    ngrams = [
        padded[end - order : end]
        for order in (2, 3, 4)
        for end in range(5, len(padded) + 1)
    ]
    buckets = [
        int.from_bytes(ngram, "little") * int(GOLDEN_RATIO_64) % 2**64 >> 47
        for ngram in ngrams
    ]
    num_letter_bytes = len(data.replace(b"\0", b""))
    margins = [
        sum(map(float, row[buckets])) / (num_letter_bytes + 8) for row in model.weights
    ] + model.biases
    likelihoods = {}
    for language, bits, bit_weights in zip(
        model.languages, model.code, model.trust, strict=True
    ):
        terms = zip(bits, bit_weights, margins, strict=True)
        likelihoods[language] = math.exp(
            -2
            * sum(
                weight * math.log1p(math.exp(-bit * margin))
                for bit, weight, margin in terms
            )
        )
    return max(likelihoods, key=likelihoods.get), pytest.approx(
        max(likelihoods.values()) / sum(likelihoods.values()), abs=1e-5
    )


def test_predictions_match_reference(spark, model):
    mixtures = [
        SYLLABLES[lang_a] + SYLLABLES[lang_b]
        for lang_a in SYLLABLES
        for lang_b in SYLLABLES
    ]
    rows = [
        (n, generate_text(n, 1 + n % 17, mixtures[n % 9]).title() + ", 12 €")
        for n in range(90)
    ] + [(90, generate_text(0, 15_000))]
    predictions_df = identify_languages(documents(spark, rows), model).select(
        "doc_id", "lang_pred", "score"
    )
    assert sorted(predictions_df.collect()) == [
        (doc_id, *reference_prediction(model, text)) for doc_id, text in rows
    ]


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["de", "en", "fr"]
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (11, "12 + 3 = 15 €"),
            (12, generate_text(5, 40, SYLLABLES["de"]).upper()),
        ],
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: tuple(row)[1:] for row in rows}
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 11)} == {("und", 0.0, True)}
    assert [predictions[doc_id][0] for doc_id in (5, 7, 12)] == ["en", "en", "de"]
    assert predictions[4][0] in model.languages and predictions[9][0] in model.languages

    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert sorted(count_rows(identified_df, "doc_id").elements(), key=str) == sorted(
        ((row.doc_id,) for row in rows if not row.ambiguous), key=str
    )


def test_uses_full_text_and_flags_even_language_mix_as_ambiguous(model):
    mixtures = [
        generate_text(1, num_words)
        + " "
        + generate_text(2, 400 - num_words, SYLLABLES["fr"])
        for num_words in range(0, 401, 2)
    ]
    predicted = model.predict(pa.array(mixtures), 0.1).to_pylist()
    assert [predicted[i]["lang_pred"] for i in (30, -30)] == ["fr", "en"]
    ambiguous_indices = [i for i, row in enumerate(predicted) if row["ambiguous"]]
    assert (
        ambiguous_indices
        and 60 < min(ambiguous_indices)
        and max(ambiguous_indices) < 140
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "one language", "en")], "en")]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    model = train_language_model(documents(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > len(labels) / 7
        and np.mean(is_correct) > 0.95
    )
