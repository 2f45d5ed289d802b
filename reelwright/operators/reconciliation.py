"""Reconcile malformed ids in the import ledger and exclusion lists against the provider catalog.

Imports match ids exactly. Spreadsheets and manual edits can change case, add whitespace or turn '000123' into
'123.0', causing listings that should be excluded to be imported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import title_key
from reelwright.operators.filters import ImportSources
from reelwright.operators.keyed import aggregate_by, lookup, union_all

# Maps each list to its id column and the catalog column it references.
ID_LISTS = {
    "import_ledger": ("uri", "uid"),
    "excluded_uids": ("uid", "uid"),
    "excluded_parents": ("parent_id", "serial_parent_id"),
}


def normalize_id(value: Column | str) -> Column:
    """Trim and lowercase an id. For numeric ids of any length, also strip leading zeros and a trailing '.0'."""
    return F.regexp_replace(
        title_key(value), r"^(?:0(?=[0-9]))*+([0-9]++)(?:\.0)?\z", "$1"
    )


def reconcile_ids(sources: ImportSources, imported: DataFrame) -> DataFrame:
    """Return one row per list (``source``) and distinct non-null id (``entry``), with its row count in ``entry_rows``.

    ``status`` is 'exact' if the id exists in the catalog. Otherwise it is 'repairable', 'ambiguous' or 'unknown' when
    one, several or no distinct catalog ids match after normalization. ``target`` is the resolved id, if unambiguous.
    For repairable entries, ``slipped_rows`` counts the ``imported`` rows whose listing has the target id; otherwise
    it is 0.
    """
    id_lists = [
        getattr(sources, source).selectExpr(
            f"'{source}' AS source", f"'{field}' AS field", f"{column} AS entry"
        )
        for source, (column, field) in ID_LISTS.items()
    ]
    entries = (
        union_all(id_lists)
        .filter("entry IS NOT NULL")
        .groupBy("source", "field", "entry")
        .count()
    )
    listings = sources.provider_catalog.join(
        imported.selectExpr("row_no", "true AS imported"), "row_no", "left"
    )
    targets = (
        listings.unpivot("imported", ["uid", "serial_parent_id"], "field", "target")
        .filter("target IS NOT NULL")
        .groupBy("field", "target")
        .agg(F.count("imported").alias("imported_rows"))
    )
    agg_exprs = (
        F.count("*").alias("alike"),
        F.min("target").alias("target"),
        F.sum("imported_rows").alias("slipped"),
    )
    candidates = aggregate_by(
        targets.withColumn("folded", normalize_id("target")),
        ["field", "folded"],
        *agg_exprs,
    )
    matched = lookup(
        entries,
        targets.selectExpr("field", "target AS entry", "true AS exact"),
        ["field", "entry"],
    )
    matched = lookup(
        matched.withColumn("folded", normalize_id("entry")),
        candidates,
        ["field", "folded"],
    )
    status = """CASE WHEN exact THEN 'exact' WHEN alike = 1 THEN 'repairable' WHEN alike > 1 THEN 'ambiguous'
        ELSE 'unknown' END"""
    return matched.withColumn("status", F.expr(status)).selectExpr(
        "source",
        "entry",
        "count AS entry_rows",
        "status",
        "CASE status WHEN 'exact' THEN entry WHEN 'repairable' THEN target END AS target",
        "if(status = 'repairable', slipped, 0) AS slipped_rows",
    )


def repair_id_list(
    sources: ImportSources, source: str, reconciled: DataFrame
) -> DataFrame:
    """Return all rows and columns of one list, with only its repairable ids replaced."""
    id_list, (column, _) = getattr(sources, source), ID_LISTS[source]
    repairs = reconciled.filter(
        (F.col("source") == source) & (F.col("status") == "repairable")
    )
    repaired = lookup(
        id_list, repairs.selectExpr(f"entry AS {column}", "target AS _target"), [column]
    )
    return repaired.withColumn(column, F.coalesce("_target", column)).drop("_target")
