"""Test the end-to-end pipeline, from landing files to canonical IDs, and its CLI."""

import csv
import json

import pytest

from reelwright.cli import main
from reelwright.operators.enrichment import (
    build_database_enriched_rows,
    lookup_and_score_database,
)
from reelwright.operators.metadata import lookup_metadata
from reelwright.plans.enrichment import run_database_enrichment, run_metadata_enrichment
from reelwright.queries.importing import imported_rows, lookup_subjects
from reelwright.runtime.staging import run_concurrently, materialize
from reelwright.settings import EnrichmentSettings
from reelwright.sources.tables import read_metadata_sources, read_table
from tests.small_catalog import CATALOG, write_small_catalog
from tests.support import get_latest_run_dir, read_csv_parts, read_json, values


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_small_catalog(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="module")
def subjects(spark, tables):
    return materialize(lookup_subjects(spark, tables), "subjects")


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (EnrichmentSettings(strategy="imdb_only"), {"m1": "imdb_id", "s2": "imdb_id"}),
        (
            EnrichmentSettings(strategy="title_only", use_translations=False),
            dict.fromkeys(["m1", "s1", "s2"], "title_search"),
        ),
        (
            EnrichmentSettings(threshold=0.8),
            {"m1": "imdb_id", "s1": "title_search", "s2": "imdb_id"},
        ),
    ],
)
def test_lookup_settings(spark, tables, subjects, settings, expected):
    lookups_df = lookup_metadata(
        subjects, read_metadata_sources(spark, tables), settings
    )
    assert (
        dict(values(lookups_df.filter("enrichment_success"), "id", "enrichment_method"))
        == expected
    )


def test_single_candidate_confidence_is_configurable_and_filter_can_be_disabled(
    spark, tables, subjects
):
    settings = EnrichmentSettings(single_candidate_confidence=0.9)
    scored_df = materialize(
        lookup_and_score_database(
            subjects, read_table(spark, tables, "content_db"), settings
        ),
        "scored",
    )
    filtered_df = build_database_enriched_rows(scored_df, settings)
    assert values(
        filtered_df, "provider_id", "enrichment_confidence", "db_imdb_id"
    ) == [("s1", 0.9, "79"), ("s2", 1.0, "77")]
    unfiltered_df = build_database_enriched_rows(
        scored_df, EnrichmentSettings(threshold=0, include_confidence_scores=False)
    )
    assert (
        unfiltered_df.count() == 5 and "overall_confidence" not in unfiltered_df.columns
    )


def test_empty_import_produces_empty_outputs_with_full_schema(spark, tables, tmp_path):
    empty_df = imported_rows(spark, tables).limit(0)
    runs = run_concurrently(
        spark,
        lambda: run_metadata_enrichment(
            empty_df, read_metadata_sources(spark, tables), f"{tmp_path}/metadata"
        ),
        lambda: run_database_enrichment(
            empty_df, read_table(spark, tables, "content_db"), f"{tmp_path}/database"
        ),
    )
    assert [(run.rows.count(), len(run.rows.columns)) for run in runs] == [
        (0, 40),
        (0, 45),
    ]
    for name in ("enriched_movies", "enriched_series"):
        (part_file,) = (get_latest_run_dir(tmp_path / "metadata") / name).glob(
            "part-*.csv"
        )
        assert part_file.read_text().strip().split(",") == runs[0].rows.columns


def test_failed_import_exits_before_enrichment(spark, tmp_path):
    tables = write_small_catalog(tmp_path / "in", provider_catalog=CATALOG * 2)
    assert (
        main(
            [
                "run",
                "--tables",
                tables,
                "--output",
                str(tmp_path),
                "--preset",
                "production",
            ]
        )
        == 1
    )
    assert (
        read_json(get_latest_run_dir(tmp_path) / "metrics.json")["status"] == "failed"
    )
    assert (
        main(
            [
                "run",
                "--tables",
                tables,
                "--output",
                str(tmp_path),
                "--mode",
                "enrichment_only",
            ]
        )
        == 1
    )
    assert not (tmp_path / "metadata").exists()


def test_cli_options_override_preset(tmp_path, capsys):
    routes = {
        "import_ledger": {
            "primary": {"path": "/in/ledger.csv", "format": "csv"},
            "backup": "/kept/ledger",
        }
    }
    (tmp_path / "routes.json").write_text(json.dumps(routes))
    options = "--preset production --no-keep-parents --strategy imdb_only --continue-on-error --dry-run"
    assert (
        main(
            f"run --tables /in --routes {tmp_path}/routes.json --output /out {options}".split()
        )
        == 0
    )
    config = json.loads(capsys.readouterr().out)
    import_settings = config["settings"]["importing"]
    enrichment_settings = config["settings"]["enrichment"]
    assert (
        import_settings["continue_on_error"],
        import_settings["filters"]["keep_parents"],
    ) == (True, False)
    assert (enrichment_settings["strategy"], enrichment_settings["threshold"]) == (
        "imdb_only",
        0.8,
    )
    assert config["routes"]["import_ledger"]["backup"] == "/kept/ledger"
    assert config["routes"]["content_db"]["primary"]["path"] == "/in/content_db.parquet"


def test_cli_runs_queries_and_providers(spark, tables, tmp_path, capsys):
    assert (
        main(
            f"query conform_movies --tables {tables} --output {tmp_path}/movies --formats csv".split()
        )
        == 0
    )
    assert len(read_csv_parts(capsys.readouterr().out.strip())) == 6
    assert (
        main(
            f"providers second --tables {tables} --output {tmp_path}/all --exclude-kids".split()
        )
        == 0
    )
    assert values(
        spark.read.parquet(f"{get_latest_run_dir(tmp_path / 'all')}/combined"), "title"
    ) == ["A", "C"]
    assert (
        main(["queries"]) == 0
        and "conform_movies: All movies" in capsys.readouterr().out
    )
