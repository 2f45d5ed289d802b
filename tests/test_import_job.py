from dataclasses import replace

import pytest

from reelwright.operators.conform import import_rows, build_lookup_subjects
from reelwright.operators.filters import ImportSources
from reelwright.operators.validation import validate_import_rows, validate_sources
from reelwright.plans.intake import run_filter_audit, run_quarantine, run_type_split
from reelwright.queries import importing, importing_sql
from reelwright.runtime.staging import create_small_df
from reelwright.settings import ImportSettings
from reelwright.sources.tables import read_import_sources, read_table
from tests.small_catalog import series, write_small_catalog
from tests.support import (
    assert_matches_sql,
    get_latest_run_dir,
    read_json,
    table,
    values,
)

STRICT_SETTINGS = ImportSettings(continue_on_error=False)


def test_import_is_independent_of_source_partitioning(spark, awkward_dir):
    source_dfs = vars(read_import_sources(spark, awkward_dir))
    repartitioned = ImportSources(
        **{name: df.repartition(7) for name, df in source_dfs.items()}
    )
    assert_matches_sql(
        build_lookup_subjects(import_rows(repartitioned)),
        awkward_dir,
        importing_sql.LOOKUP_SUBJECTS,
    )


def test_reports_missing_columns_and_skips_their_rules(spark):
    catalog_df = create_small_df(spark, [("a",), (None,)], "title string")
    assert values(
        validate_sources({"provider_catalog": catalog_df}), "rule", "violations"
    ) == [
        ("missing_title", 1),
        ("required_columns", 3),
    ]
    import_df = create_small_df(
        spark, [("0", 1), ("free", 3), (None, None)], "price string, type int"
    )
    assert values(validate_import_rows(import_df), "rule", "violations") == [
        ("invalid_type", 2),
        ("missing_columns", 15),
        ("non_numeric_price", 2),
    ]


def test_quarantine_and_type_split_each_output_every_row_once(
    spark, awkward_dir, tmp_path
):
    catalog_df = read_table(spark, awkward_dir, "provider_catalog")
    expected = values(catalog_df, *catalog_df.columns)
    quarantined_df = run_quarantine(catalog_df, f"{tmp_path}/checked").drop("rules")
    clean_df = spark.read.parquet(f"{get_latest_run_dir(tmp_path / 'checked')}/clean")
    assert values(quarantined_df.union(clean_df), *catalog_df.columns) == expected
    run_type_split(catalog_df, f"{tmp_path}/split")
    run_dir = get_latest_run_dir(tmp_path / "split")
    assert (
        values(spark.read.parquet(f"{run_dir}/splits"), *catalog_df.columns) == expected
    )
    assert "'trailer'" in read_json(run_dir / "metrics.json")["warnings"][0]


def test_type_split_reports_every_unexpected_type(spark, tmp_path):
    unexpected_types = [None, *(f"kind{i:03d}" for i in range(199))]
    run_type_split(
        table(
            spark,
            "provider_catalog",
            [{"type": content_type} for content_type in ["movie", *unexpected_types]],
        ),
        str(tmp_path),
    )
    (warning,) = read_json(get_latest_run_dir(tmp_path) / "metrics.json")["warnings"]
    assert (
        warning.startswith("200 unexpected types")
        and values(spark.read.json(warning.split()[-1]), "type") == unexpected_types
    )


def test_audit_reports_removals_per_rule_and_phrase(spark, tmp_path):
    run_filter_audit(
        read_import_sources(spark, write_small_catalog(tmp_path / "in")),
        f"{tmp_path}/out",
    )
    steps = read_json(get_latest_run_dir(tmp_path / "out") / "metrics.json")[
        "operations"
    ]
    removed_counts = {
        step["name"]: step["output_count"]
        for step in steps
        if step["phase"] == "removed"
    }
    assert removed_counts == {
        "imported": 1,
        "keyword": 1,
        "keyword: پشت صحنه": 1,
        "documentary": 1,
    }


def test_provider_counts(spark, awkward_dir):
    statuses_df = importing.all_providers_run(spark, awkward_dir)
    assert_matches_sql(
        statuses_df.drop("error"), awkward_dir, importing_sql.PROVIDER_COUNTS
    )
    assert values(statuses_df.filter("error != ''"), "provider") == ["broken"]
