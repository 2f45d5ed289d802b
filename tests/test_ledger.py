"""Tests for import ledger rollback and ID reconciliation."""

import re

import pytest

from reelwright.cli import main
from reelwright.plans.intake import run_id_reconciliation
from reelwright.queries import importing_sql, intake_sql, stores_sql
from reelwright.sources.tables import read_import_sources
from tests.small_catalog import BASE_DATE, episode, movie, write_small_catalog
from tests.support import (
    assert_same_rows,
    connect,
    get_latest_run_dir,
    query_rows,
    values,
)
from tests.test_csv_records import listing


def reference_ledger_additions(tables_dir: str) -> list[dict]:
    with connect(tables_dir) as conn:
        conn.sql("""CREATE TABLE additions AS
            SELECT DISTINCT 0 AS run_no, uri, NULL::TEXT AS file_name, NULL::BIGINT AS delivered_rows,
                false AS withdrawn
            FROM import_ledger WHERE uri IS NOT NULL""")
        conn.sql(
            "CREATE OR REPLACE VIEW import_ledger AS SELECT uri FROM additions WHERE NOT withdrawn"
        )
        exports = conn.sql(
            f"SELECT file_name, age FROM ({intake_sql.EXPORTS}) ORDER BY export_no"
        ).fetchall()
        for run_no, (file_name, age) in enumerate(exports + exports[-1:], start=1):
            conn.sql(
                f"UPDATE additions SET withdrawn = true WHERE run_no = 1 AND {run_no > len(exports)}"
            )
            conn.sql(
                f"""INSERT INTO additions SELECT {run_no}, url, '{file_name}', count(*), false
                FROM ({importing_sql.import_rows_sql(intake_sql.landed_catalog(age))})
                WHERE url NOT IN (FROM import_ledger) GROUP BY url"""
            )
        return conn.sql("FROM additions").to_arrow_table().to_pylist()


def test_rollback_sql_matches_sequential_imports(awkward_dir):
    actual = query_rows(awkward_dir, stores_sql.LEDGER_ROLLBACK_RUN)
    assert_same_rows(actual, reference_ledger_additions(awkward_dir))
    active_uris = [row["uri"] for row in actual if not row["withdrawn"]]
    last_run_no = max(row["run_no"] for row in actual)
    withdrawn_uris = {row["uri"] for row in actual if row["withdrawn"]}
    assert len(active_uris) == len(set(active_uris))
    assert (
        set()
        < {row["uri"] for row in actual if row["run_no"] == last_run_no}
        <= withdrawn_uris
    )


def test_malformed_ids_are_repaired_only_when_unambiguous(spark, tmp_path):
    catalog = [
        *(movie(uid, "شب") for uid in ("000123", "000123", "Ab", "aB", "0", "9" * 40)),
        episode("e", "S1", 1),
    ]
    ledger_uris = [
        "123.0",
        "123.0",
        "ab",
        "Ab",
        "00.0",
        "0" + "9" * 40,
        "9" * 39 + "8",
        "123.00",
        None,
    ]
    tables_dir = write_small_catalog(
        tmp_path / "in",
        provider_catalog=catalog,
        import_ledger=[{"uri": uri, "imported_at": BASE_DATE} for uri in ledger_uris],
        excluded_uids=[{"uid": "s1"}],
        excluded_parents=[{"parent_id": "s1\N{NO-BREAK SPACE}"}],
    )
    entries = run_id_reconciliation(
        read_import_sources(spark, tables_dir), f"{tmp_path}/out"
    )
    assert values(
        entries, "entry", "entry_rows", "status", "target", "slipped_rows"
    ) == [
        ("00.0", 1, "repairable", "0", 1),
        ("0" + "9" * 40, 1, "repairable", "9" * 40, 1),
        ("123.0", 2, "repairable", "000123", 2),
        ("123.00", 1, "unknown", None, 0),
        ("9" * 39 + "8", 1, "unknown", None, 0),
        ("Ab", 1, "exact", "Ab", 0),
        ("ab", 1, "ambiguous", None, 0),
        ("s1", 1, "unknown", None, 0),
        ("s1\N{NO-BREAK SPACE}", 1, "repairable", "S1", 1),
    ]
    proposed = spark.read.parquet(
        f"{get_latest_run_dir(tmp_path / 'out')}/proposed/import_ledger"
    )
    assert proposed.columns == ["uri", "imported_at"]
    assert values(proposed, "uri") == [
        None,
        "0",
        "000123",
        "000123",
        "123.00",
        "9" * 39 + "8",
        "9" * 40,
        "Ab",
        "ab",
    ]
