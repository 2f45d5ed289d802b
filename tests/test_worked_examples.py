"""Check queries against hand-computed results to catch logic errors shared by a query and its reference SQL."""

import json
from datetime import timedelta

import pytest

from reelwright.queries import database, importing, metadata, quality, services
from tests.small_catalog import (
    BASE_DATE,
    document,
    episode,
    link,
    movie,
    series,
    write_small_catalog,
)
from tests.support import values, write_tables


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    return write_small_catalog(tmp_path_factory.mktemp("small"))


def rows(df, *columns: str) -> list[tuple]:
    collected = values(df, *(columns or (f"`{name}`" for name in df.columns)))
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in collected
    ]


def drops(file_name: str, day: int, *records: str) -> list[dict]:
    """Build catalog_drops rows, padding 'uid,title,episode' to a full CSV record and leaving other text unchanged."""
    csv_texts = [
        "{},{},,,,,{},,,,,,,".format(*text.split(",")) if text.count(",") == 2 else text
        for text in records
    ]
    return [
        {
            "file_name": file_name,
            "modified_at": BASE_DATE.replace(day=day),
            "csv_text": text,
        }
        for text in csv_texts
    ]


def call(service: str, request: str, **overrides) -> dict:
    return {
        "service": service,
        "request": request,
        "received_at": BASE_DATE,
        "http_status": 200,
        **overrides,
    }


def test_season_import_gaps(spark, tmp_path):
    episodes = [
        ("a", 1, 1),
        ("b", 1, 2),
        ("c", 1, 2),
        (None, 1, 5),
        ("d", 1, 0),
        ("e", 2, 2),
        ("f", 3, 1),
        ("g", None, 1),
    ]
    catalog = [
        {**episode(uid, "s", number), "serial_season": season}
        for uid, season, number in episodes
    ]
    catalog.append(
        series("p", "t", serial_parent_id="s", serial_season=1, serial_episode=3)
    )
    tables_dir = write_tables(
        tmp_path,
        provider_catalog=catalog,
        import_ledger=[{"uri": uri} for uri in ("b", "b", "c", "A", None)],
    )
    assert rows(quality.season_import_gaps(spark, tables_dir)) == [
        ("s", 1, 3, 5, 2, 3, 1, 1),
        ("s", 2, 1, 2, 1, 1, 0, 0),
        ("s", 3, 1, 1, 0, None, 0, 0),
    ]


def test_provider_overlap(spark, tmp_path):
    main_rows = [
        movie("a", "", " The  Café"),
        movie("b", "", "the café"),
        series("c", "", "Wind"),
        movie("d", "", "NAN"),
    ]
    main_rows.append({**episode("e", "c", 1), "title_en": "Pilot"})
    second_listings = [
        ("THE CAFÉ", "Movie", 6.0),
        ("The Café", "Movie", None),
        ("The Cafe", "Movie", 2.0),
        ("Wind", "movie", 9.0),
    ]
    second_rows = [
        {"title": title, "type": kind, "rating": rating}
        for title, kind, rating in second_listings
    ]
    assert rows(
        quality.provider_overlap(
            spark,
            write_tables(
                tmp_path, provider_catalog=main_rows, second_catalog=second_rows
            ),
        )
    ) == [
        ("the cafe", "movie", "second_only", 0, 1, 2.0),
        ("the café", "movie", "both", 2, 2, 6.0),
        ("wind", "series", "main_only", 1, 0, None),
    ]


def test_catalog_keep_first(spark, tmp_path):
    catalog = [
        movie("a", None),
        movie("a", ""),
        movie("a", None, listed_at=BASE_DATE),
        movie("A", "x"),
        *[movie(None, "y")] * 2,
    ]
    assert rows(
        quality.catalog_keep_first(
            spark, write_tables(tmp_path, provider_catalog=catalog)
        )
    ) == [
        (None, 5, "y", "movie", None, 1, 1),
        ("A", 4, "x", "movie", None, 0, 1),
        ("a", 1, None, "movie", None, 2, 2),
    ]


def test_folded_title_match_and_database_by_imdb_id(spark, tmp_path):
    catalog = [
        movie("a", "كوه ۲", imdb_url=link("012")),
        series("b", "باد", imdb_url=link("12")),
        movie("c", "None"),
    ]
    db_entries = [
        ("کوه2", "12", 1),
        ("کو‌ه ٢", "12", 1),
        ("كوه ۲", "012", 2),
        ("باد", "012", 1),
        ("none", "", 1),
    ]
    db_rows = [
        {"title_fa": title, "imdb_id": digits, "movie_status_id": status}
        for title, digits, status in db_entries
    ]
    tables_dir = write_tables(tmp_path, provider_catalog=catalog, content_db=db_rows)
    assert rows(database.folded_title_match(spark, tables_dir)) == [
        (1, "کوه2", 2, 1, True),
        (2, "باد", 1, 4, False),
    ]
    assert rows(
        database.database_by_imdb_id(spark, tables_dir), "uid", "content_id", "imdb_id"
    ) == [
        ("a", 4, "012"),
        ("b", 1, "12"),
        ("b", 2, "12"),
    ]


def test_metadata_refresh_worklist(spark, tmp_path):
    catalog = [
        movie("m", "t", imdb_url=link(digits))
        for digits in ("1", "2", "3", "9", "9", "10", "x")
    ]
    ages = {"1": timedelta(hours=24), "2": timedelta(hours=24, seconds=1)}
    details = [
        {**document(digits, "T"), "fetched_at": BASE_DATE - age}
        for digits, age in ages.items()
    ]
    details.append({**document("3", None), "fetched_at": BASE_DATE})
    tables_dir = write_tables(tmp_path, provider_catalog=catalog, title_details=details)
    assert rows(
        services.metadata_refresh_worklist(spark, tables_dir),
        "position",
        "id",
        "reason",
        "catalog_rows",
    ) == [
        (1, "tt9", "missing", 2),
        (2, "tt10", "missing", 1),
        (3, "tt2", "stale", 1),
        (4, "tt3", "missing", 1),
    ]


def test_series_id_from_episode_id(spark, tmp_path):
    catalog = [
        *(series("s", "t", imdb_url=link(digits)) for digits in "1234x"),
        movie("m", "t", imdb_url=link("2")),
    ]
    index = [
        document("1", "", "tvSeries"),
        {**document("2", "", "tvEpisode"), "parent_id": "tt1"},
    ]
    index.append(document("3", "", "tvEpisode"))
    details = [{**document("1", " Wind "), "fetched_at": BASE_DATE}]
    tables_dir = write_tables(
        tmp_path, provider_catalog=catalog, title_index=index, title_details=details
    )
    assert rows(metadata.series_id_from_episode_id(spark, tables_dir)) == [
        (1, "tt1", "direct", "tt1", " Wind ", 1999),
        (2, "tt2", "via_episode", "tt1", " Wind ", 1999),
        (3, "tt3", "orphan_episode", None, None, None),
        (4, "tt4", "unknown", "tt4", None, None),
    ]


def test_metadata_flatten(spark, tmp_path):
    nested_record = {
        **document("1", " Night ", "None"),
        "original_title": " nan ",
        "genres": ["War", None, "War"],
        "rating": {"aggregate_rating": 0.0},
        "stars": [{"display_name": "Ann", "id": "nm1"}, None, {"id": "nm2"}],
        "writers": [],
        "spoken_languages": [{"name": "Persian"}],
    }
    flattened_df = metadata.metadata_flatten(
        spark,
        write_tables(tmp_path, title_details=[nested_record, document("2", None)]),
    )
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in flattened_df.collect()
    ] == [
        {
            "fetch_no": 1,
            "imdb_id": "tt1",
            "imdb_primary_title": "Night",
            "imdb_start_year": 1999,
            "imdb_genres": "War, War",
            "imdb_rating": 0.0,
            "imdb_stars": "Ann (nm1);  (nm2)",
            "imdb_spoken_languages": "Persian ()",
        }
    ]


def test_import_settings_comparison(spark, small):
    assert rows(importing.import_settings_comparison(spark, small)) == [
        (False, False, 8, 4, 3, 0, 1),
        (False, True, 7, 3, 3, 0, 1),
        (True, False, 9, 4, 3, 2, 3),
        (True, True, 8, 3, 3, 2, 3),
    ]


def test_strategy_threshold_comparison(spark, small):
    assert rows(metadata.strategy_threshold_comparison(spark, small)) == [
        *[("dual_branch", percent, 5, 4, 2, 4, 0.97) for percent in (60, 70)],
        ("dual_branch", 80, 5, 3, 1, 3, 1.0),
        *[("imdb_only", percent, 5, 2, 0, 2, 1.0) for percent in (60, 70, 80)],
        *[("title_only", percent, 5, 4, 4, 4, 0.97) for percent in (60, 70)],
        ("title_only", 80, 5, 3, 3, 3, 1.0),
    ]


def test_match_review_sample(spark, tmp_path):
    # The SHA-256 digests of 'c', 'b' and 'a' begin with 2e7d, 3e23 and ca97.
    catalog = [movie(uid, "t", imdb_url=link("0000001")) for uid in "abc"] + [
        movie(f"x{n}", "t") for n in range(60)
    ]
    sample_df = metadata.match_review_sample(
        spark, write_small_catalog(tmp_path, provider_catalog=catalog)
    )
    actual = rows(sample_df, "method", "draw_no", "stratum_size", "id")
    assert actual[:3] == [
        ("imdb_id", 1, 3, "c"),
        ("imdb_id", 2, 3, "b"),
        ("imdb_id", 3, 3, "a"),
    ]
    assert [row[:3] for row in actual[3:]] == [
        ("none", number, 60) for number in range(1, 51)
    ]


def test_metadata_and_database_episode_fanout(spark, small):
    enriched_df = metadata.episode_enrichment_fanout(spark, small)
    assert rows(
        enriched_df,
        "url",
        "episode_no",
        "series_episodes",
        "enrichment_method",
        "imdb_id",
        "imdb_primary_title",
    ) == [
        ("e1", 1, 2, "imdb_id", "tt0000003", "Glass House"),
        ("e2", 2, 2, "imdb_id", "tt0000003", "Glass House"),
        ("e3", 1, 1, "title_search", "tt0000004", "Wind"),
    ]
    linked_df = database.database_episode_fanout(spark, small)
    assert rows(linked_df, "url", "enrichment_confidence", "content_id") == [
        ("e1", 1.0, 1),
        ("e2", 1.0, 1),
        ("e3", 0.0, 3),
    ]


def test_lookup_failure_reasons(spark, tmp_path):
    catalog = [
        movie("a", "t", "Unheard", imdb_url=link("9")),
        movie("b", "t", imdb_url=link("9?x")),
        movie("c", " "),
    ]
    tables_dir = write_small_catalog(
        tmp_path, provider_catalog=[*catalog, movie("d", "t", "Night")]
    )
    assert rows(
        metadata.lookup_failure_reasons(spark, tables_dir),
        "id",
        "id_failure",
        "title_failure",
    ) == [
        ("a", "unknown", "no_match"),
        ("b", "malformed", "untranslated"),
        ("c", "no_id", "no_title"),
    ]


def test_lookup_processing_time(spark, tmp_path):
    responses = [
        call("title", "tt0000003", elapsed_ms=100),
        call("title", "tt0000003", elapsed_ms=300),
    ]
    responses += [
        call("search", "Night", content_type=kind, elapsed_ms=50)
        for kind in ("movie", "series")
    ]
    responses += [{**responses[0], "response_no": 1}, call("title", "tt0000099")]
    assert rows(
        metadata.lookup_processing_time(
            spark, write_small_catalog(tmp_path, service_responses=responses)
        )
    ) == [
        ("all", 5, 2, 4, 225.0, 150.0),
        ("movie", 3, 1, 2, 50.0, 50.0),
        ("series", 2, 1, 2, 400.0, 200.0),
    ]


def test_database_enrichment_summary(spark, small):
    summary_df = database.database_enrichment_summary(spark, small)
    assert rows(
        summary_df,
        "content_type",
        "total_records",
        "successful",
        "avg_confidence",
        "avg_quality_score",
    ) == [
        ("all", 1, 1, 1.0, 0.6),
        ("all", 5, 2, 0.2, 0.18),
        ("movie", 0, 0, None, None),
        ("movie", 3, 0, 0.0, 0.0),
        ("series", 1, 1, 1.0, 0.6),
        ("series", 2, 2, 0.5, 0.45),
    ]
