"""Tests for incremental jobs that build on previous runs, using a fake service with synthetic responses."""

import json
from dataclasses import dataclass

import pytest

from reelwright.operators.metadata import MetadataSources
from reelwright.plans.refreshing import run_database_sync
from reelwright.queries.importing import imported_rows
from reelwright.settings import EnrichmentSettings, ImportSettings, Preset
from reelwright.sinks.versioned import VersionedTable
from reelwright.sources.tables import read_table
from tests.small_catalog import BASE_DATE, link, movie, write_small_catalog
from tests.support import get_latest_run_dir, read_json, table, values
from tests.test_remote import FakeClient

IMDB_ONLY_PRESET = Preset(
    ImportSettings(validate=False, write_splits=False),
    EnrichmentSettings(strategy="imdb_only"),
)
TITLE_RESPONSES = {
    "tt0000099": {"id": "tt0000099", "primaryTitle": "Mountain"},
    "tt0000003": {"id": "tt0000003", "primaryTitle": "Glass House, Renamed"},
    "Blue River": {
        "titles": [{"id": "tt0000002", "type": "movie", "primaryTitle": "Blue River"}]
    },
    "tt0000002": {
        "id": "tt0000002",
        "type": "movie",
        "primaryTitle": "Blue River",
        "startYear": 2001,
    },
}


@dataclass(frozen=True)
class FakeTitleService(FakeClient):
    def __call__(self, service: str, request: str) -> tuple[int | None, str | None]:
        super().__call__(service, request)
        return (
            (200, json.dumps(TITLE_RESPONSES[request]))
            if request in TITLE_RESPONSES
            else (400, None)
        )


def test_database_sync_merges_per_field_and_is_idempotent(spark, tmp_path):
    def make_response(day: int, columns: list[str], *rows: list) -> dict:
        body = json.dumps(
            {"data": {"cols": [{"name": name} for name in columns], "rows": rows}}
        )
        return {
            "service": "dataset",
            "request": "r",
            "received_at": BASE_DATE.replace(day=day),
            "http_status": 200,
            "body": body,
        }

    responses = [
        make_response(
            3,
            ["content_id", "year", "mpaa"],
            [9, None, ""],
            [1, 1994, None],
            [None, 1, "x"],
        ),
        make_response(
            2,
            ["content_id", "title_fa", "year", "mpaa", "movie_status_id"],
            [9, "کوه", 2001, "R", 1],
        ),
        {**make_response(4, []), "body": "<html>"},
    ]
    tables_dir = write_small_catalog(tmp_path / "in")
    inputs = (
        imported_rows(spark, tables_dir),
        read_table(spark, tables_dir, "content_db"),
        table(spark, "service_responses", responses),
    )
    for _ in range(2):
        synced_df, run = run_database_sync(*inputs, f"{tmp_path}/out")
        assert values(
            synced_df.filter("content_id IN (1, 9)"),
            "title_fa",
            "year",
            "mpaa",
            "origin",
        ) == [
            ("خانه", "1994", None, "stored"),
            ("کوه", "2001", "", "fetched"),
        ]
    content_table = VersionedTable(spark, f"{tmp_path}/out/content_db")
    assert content_table.version() == 1 and values(
        content_table.added_in(1), "content_id"
    ) == [1, 9]
    assert values(run.scored.filter("id = 'm3'"), "db_content_id", "db_year") == [
        (9, 2001.0)
    ]
    intake_metrics = read_json(
        get_latest_run_dir(tmp_path / "out" / "intake") / "metrics.json"
    )
    assert (intake_metrics["error_count"], intake_metrics["warnings"]) == (
        1,
        ["1 dataset rows have no content_id"],
    )
