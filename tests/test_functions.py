"""Check column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from reelwright.functions import ids, scoring, text
from reelwright.functions.similarity import Threshold, key_similarity
from reelwright.functions.translation import clean_translation, translation_prompt
from reelwright.runtime.staging import create_small_df
from reelwright.settings import EnrichmentSettings, TitleKinds
from tests.awkward_tables import EM_SPACE, JOINER, NBSP

BASE_URL = "https://www.titles.example"

TEXT_CASES = {
    text.trim: {
        f"{NBSP}\t a b{EM_SPACE}\n": "a b",
        f"{JOINER}a": f"{JOINER}a",
        " ": "",
        None: None,
    },
    text.words: {
        f" a{NBSP}b  a{EM_SPACE}c{JOINER}d": ["a", "b", f"c{JOINER}d"],
        "": [],
    },
    text.is_present: {
        "a": True,
        "null": True,
        " nan": True,
        "nan": False,
        "NAN": False,
        NBSP: False,
        None: False,
    },
    text.clean_value: {
        "": None,
        "null": None,
        "None": None,
        "NAN": None,
        "nan": "nan",
        " null": " null",
    },
    text.clean_title: {" nan ": None, "NAN": None, " Nan ": "Nan", NBSP: ""},
    text.fold_persian: {f"شيشه{JOINER}ى كـوه ۲٣ A": "شیشهیکوه23a"},
    ids.link_id: {
        f"{BASE_URL}/title/tt0111161/": "0111161",
        f"{BASE_URL}/title/tt0111161?ref=x": "0111161?ref=x",
        f"{BASE_URL}/title/tt1/title/tt2": "1",
        f"{BASE_URL}/title/tt": "",
        f"{BASE_URL}/TITLE/tt1": None,
        f"{BASE_URL}/name/nm1": None,
        None: None,
    },
    ids.service_id: {
        "tt0111161": "tt0111161",
        f" 0111161{NBSP}": "tt0111161",
        **dict.fromkeys(
            ["", "tt", "NAN", "tt12x", "123.0", "TT1", "tttt1", "۱۲۳", "1\n2", None]
        ),
    },
    ids.padded_id: {"111161": "0111161", "12345678": "12345678", None: None},
    ids.title_number: {" tt00120 ": "120", "000": None, "12?ref=x": None},
    ids.plain_number: {
        **{"7.5": 7.5, " 1994.0 ": 1994.0, "-3": -3.0, "+4": 4.0},
        **dict.fromkeys(
            ["1,234", "12d", "NAN", "nan", "Infinity", "1e3", ".5", "5.", "", None]
        ),
    },
    ids.numeric_id: {
        **{"0123.0": "123", "+7.9": "7", "-05": "-5", "9" * 25: "9" * 25},
        **dict.fromkeys(["0", "0.7", "-0", "tt123", "", None]),
    },
    clean_translation: {
        "Translation: Title: X": "X",
        "Title: Translation: X": "Translation: X",
        "Title: Title: X": "Title: X",
        "title: X": "title: X",
        f' Here\'s the translation:{NBSP}" A\nB " ': "A\nB",
        '""X""': '"X"',
        '"X': '"X',
        '"': "",
    },
}


def evaluate(spark, function, rows: list[tuple], schema: str) -> list:
    df = create_small_df(spark, rows, schema)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_unary_string_function_returns_expected_values(spark, function):
    cases = TEXT_CASES[function]
    results = evaluate(spark, function, [(value,) for value in cases], "given string")
    assert dict(zip(cases, results, strict=True)) == cases


def test_search_similarity(spark):
    cases = {
        ("night river", "night river"): 1.0,
        ("night river", "river of night"): 1.0,
        ("king", "the kingdom"): 0.8,
        ("night river 2", "night river"): 0.8,
        ("one two three four", "one two three five"): 0.6,
        ("a b", "b a"): 0.0,
        ("🎬🎬 x", "y 🎬🎬"): 0.0,
        ("100%", "100 x"): 0.0,
        ("", ""): 0.0,
        ("", "night"): 0.0,
        (None, "night"): 0.0,
    }
    assert evaluate(spark, key_similarity, list(cases), "a string, b string") == list(
        cases.values()
    )


def test_title_confidence_counts_short_words_and_ignores_nan(spark):
    cases = {
        (" A b", "b a"): 1.0,
        ("night river", "river of night"): 2 / 3,
        ("NaN", "nan"): 0.0,
        (" ", "x"): 0.0,
    }
    assert evaluate(
        spark, scoring.title_confidence, list(cases), "a string, b string"
    ) == list(cases.values())


def test_search_confidence_threshold_is_inclusive(spark):
    def meets_threshold(similarity, year, title_type):
        return scoring.at_least(
            scoring.search_confidence(similarity, year, title_type, TitleKinds()), 0.7
        )

    cases = {
        (5 / 6, 1999, "short"): True,
        (5 / 6, 0, "tvMovie"): True,
        (0.5, 1999, "movie"): True,
        (0.8, None, "movie"): False,
        (1.0, 0, None): False,
    }
    assert evaluate(
        spark, meets_threshold, list(cases), "s double, y int, k string"
    ) == list(cases.values())


def test_year_confidence_ignores_fractional_part(spark):
    years = [(1899.9,), (1900.0,), (2030.9,), (2031.0,), (None,)]
    assert evaluate(spark, scoring.year_confidence, years, "year double") == [
        0.5,
        1.0,
        1.0,
        0.5,
        0.5,
    ]


def test_prompt_includes_title_and_content_type(spark):
    movie_prompt, series_prompt = evaluate(
        spark,
        translation_prompt,
        [("شب 100%", "movie"), ("رود", "series")],
        "t string, k string",
    )
    assert (
        'movie "شب 100%"' in movie_prompt
        and 'TV series "رود"' in series_prompt
        and "movie" not in series_prompt
    )
    assert movie_prompt.endswith("English translation:")


@pytest.mark.parametrize(
    "build",
    [
        lambda: Threshold(0.0, inclusive=True),
        lambda: Threshold(1.1),
        lambda: EnrichmentSettings(threshold=-0.1),
        lambda: EnrichmentSettings(strategy="guess"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
