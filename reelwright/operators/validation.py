"""Validation rules for sources and outputs, used to build reports and quarantine invalid rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import plain_number
from reelwright.functions.listings import has_known_type, is_movie, is_parent
from reelwright.functions.text import null_to_empty
from reelwright.operators.keyed import lookup, union_all
from reelwright.runtime.staging import create_small_df
from reelwright.schemas import IMPORT_FIELDS, MOVIE_CODE, SERIES_CODE
from reelwright.settings import ImportSettings

_CATALOG_DATASET = "provider_catalog"
REQUIRED_COLUMNS = {
    _CATALOG_DATASET: ("uid", "title", "type", "serial_is_parent"),
    "import_ledger": ("uri",),
    "id_corrections": ("uid", "correct_imdb"),
    "excluded_uids": ("uid",),
}
REQUIRED_MATCH_COLUMNS = ("Id", "title", "titleEn", "url", "type", "imdbId")
# Partial violation counts per rule; `odd` holds the invalid type value, if any.
_VIOLATION_SCHEMA = "dataset string, rule string, violations bigint, odd string"


@dataclass(frozen=True)
class ValidationRule:
    """A violation predicate (``broken``) and the columns required to evaluate it (``needs``)."""

    needs: tuple[str, ...]
    broken: Column


def get_listing_rules(
    link_host: str = ImportSettings.link_host,
) -> dict[str, ValidationRule]:
    """Return the row-level validation rules for listings, keyed by name."""
    parent_columns = ("serial_is_parent", "serial_parent_id")
    has_invalid_host = F.isnotnull("imdb_url") & ~F.col("imdb_url").contains(link_host)
    return {
        "null_uid": ValidationRule(("uid",), F.isnull("uid")),
        "missing_title": ValidationRule(("title",), F.isnull("title")),
        "missing_type": ValidationRule(("type",), F.isnull("type")),
        "invalid_type": ValidationRule(("type",), ~has_known_type()),
        "without_parent": ValidationRule(
            parent_columns, ~is_parent() & F.isnull("serial_parent_id")
        ),
        "parent_with_parent": ValidationRule(
            parent_columns, is_parent() & F.isnotnull("serial_parent_id")
        ),
        "invalid_imdb_url": ValidationRule(("imdb_url",), has_invalid_host),
    }


def get_import_rules(
    link_host: str = ImportSettings.link_host,
) -> dict[str, ValidationRule]:
    """Return the rules that exclude a listing from an import. Unlike the report rules, they allow movies without a parent."""
    rules = get_listing_rules(link_host)
    parent_rule = rules.pop("without_parent")
    return rules | {
        "episode_without_parent": ValidationRule(
            (*parent_rule.needs, "type"), parent_rule.broken & ~is_movie()
        )
    }


def _build_violation_counts(
    rules: Mapping[str, ValidationRule], df: DataFrame
) -> dict[str, Column]:
    """Return a violation count expression for each rule whose required columns are in ``df``."""
    return {
        name: F.count_if(rule.broken)
        for name, rule in rules.items()
        if set(rule.needs) <= set(df.columns)
    }


def _count_uid_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and duplicate uids for all sources in a single shuffle."""
    uids = union_all(
        [
            df.selectExpr(f"'{name}' AS dataset", "string(uid) AS uid")
            for name, df in sources.items()
        ]
    )
    violations_sql = "stack(2, 'null_uid', if(uid IS NULL, count, 0), 'duplicate_uid', count - 1) AS (rule, violations)"
    return uids.groupBy("dataset", "uid").count().selectExpr("dataset", violations_sql)


def _count_listing_violations(
    catalog: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Count violations grouped by invalid type, so the same pass also yields the invalid type values."""
    invalid_type = (
        F.when(~has_known_type(), F.col("type"))
        if "invalid_type" in count_exprs
        else F.lit(None)
    )
    return (
        catalog.groupBy(invalid_type.cast("string").alias("odd"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .unpivot("odd", None, "rule", "violations")
        .selectExpr(
            f"'{_CATALOG_DATASET}' AS dataset",
            "rule",
            "violations",
            "if(rule = 'invalid_type', odd, NULL) AS odd",
        )
    )


def _build_source_report(
    sources: Mapping[str, DataFrame],
    rules: Mapping[str, ValidationRule],
    *extra_aggs: Column,
) -> DataFrame:
    known_sources = {
        name: df for name, df in sources.items() if name in REQUIRED_COLUMNS
    }
    uid_sources = {
        name: df for name, df in known_sources.items() if "uid" in df.columns
    }
    rules = {name: rule for name, rule in rules.items() if name != "null_uid"}
    listing_counts = (
        _build_violation_counts(rules, known_sources[_CATALOG_DATASET])
        if _CATALOG_DATASET in known_sources
        else {}
    )

    # Seed one row per rule so that empty sources still appear in the report.
    seed_rows = [
        *[
            (
                name,
                "required_columns",
                len({*REQUIRED_COLUMNS[name]} - {*known_sources[name].columns}),
            )
            for name in known_sources
        ],
        *[
            (name, rule, 0)
            for name in uid_sources
            for rule in ("null_uid", "duplicate_uid")
        ],
        *[(_CATALOG_DATASET, rule, 0) for rule in listing_counts],
    ]
    spark = next(iter(sources.values())).sparkSession
    violation_dfs = [
        create_small_df(spark, [(*row, None) for row in seed_rows], _VIOLATION_SCHEMA),
        *([_count_uid_violations(uid_sources)] if uid_sources else []),
        *(
            [_count_listing_violations(known_sources[_CATALOG_DATASET], listing_counts)]
            if listing_counts
            else []
        ),
    ]
    totals = F.expr("sum(violations) AS violations"), F.expr(
        "sum(violations) = 0 AS passed"
    )
    return union_all(violation_dfs).groupBy("dataset", "rule").agg(*totals, *extra_aggs)


def validate_sources(
    sources: Mapping[str, DataFrame], link_host: str = ImportSettings.link_host
) -> DataFrame:
    """Report the violations per source and rule, with the invalid types listed in ``detail``.

    A missing required column counts as a violation; rules that depend on a missing column are skipped.
    """
    detail = F.expr("listagg(odd, ',') WITHIN GROUP (ORDER BY odd) AS detail")
    return _build_source_report(sources, get_listing_rules(link_host), detail)


def check_import_sources(
    sources: Mapping[str, DataFrame], link_host: str = ImportSettings.link_host
) -> DataFrame:
    """Like :func:`validate_sources`, but use :func:`get_import_rules` and return only counts, which are safe to collect."""
    return _build_source_report(sources, get_import_rules(link_host))


def _build_output_report(
    dataset: str, df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all violation counts in a single pass and return one row per rule."""
    return (
        df.agg(
            F.count("*").alias("checked_rows"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .unpivot("checked_rows", None, "rule", "violations")
        .selectExpr(
            f"'{dataset}' AS dataset",
            "rule",
            "checked_rows",
            "violations",
            "violations = 0 AS passed",
        )
    )


def validate_import_rows(df: DataFrame) -> DataFrame:
    """Validate rows against the import format and report the violations per rule."""
    is_known_type = F.coalesce(
        F.col("type").try_cast("double").isin(MOVIE_CODE, SERIES_CODE), F.lit(False)
    )
    rules = {
        "non_numeric_price": ValidationRule(
            ("price",), plain_number(F.col("price").cast("string")).isNull()
        ),
        "invalid_type": ValidationRule(("type",), ~is_known_type),
        "missing_title": ValidationRule(("title",), F.isnull("title")),
    }
    missing_count = F.lit(len(IMPORT_FIELDS.keys() - set(df.columns))).cast("long")
    return _build_output_report(
        "import",
        df,
        {"missing_columns": missing_count, **_build_violation_counts(rules, df)},
    )


def validate_match_rows(df: DataFrame) -> DataFrame:
    """Report the missing values in each required column of the final match rows."""
    return _build_output_report(
        "match",
        df,
        {
            name: F.count_if(null_to_empty(name) == "")
            for name in REQUIRED_MATCH_COLUMNS
        },
    )


def with_violated_rules(
    catalog: DataFrame, link_host: str = ImportSettings.link_host
) -> DataFrame:
    """Add a ``rules`` array column naming the import rules that each listing violates."""
    # Wrap the uid in an array to make the join key null-safe.
    uid_key = F.array("uid").alias("uid_key")
    duplicate_uids = (
        catalog.groupBy("uid")
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(uid_key, "first_row_no")
    )
    conditions = {
        name: rule.broken
        for name, rule in get_import_rules(link_host).items()
        if name != "missing_type"
    }
    conditions["duplicate_uid"] = F.col("row_no") > F.col("first_row_no")
    violated_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    return lookup(catalog.select("*", uid_key), duplicate_uids, ["uid_key"]).select(
        *catalog.columns, violated_rules.alias("rules")
    )
