"""Filter a catalog to the listings that are new and eligible for import."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.listings import is_movie, is_parent
from reelwright.operators.keyed import (
    flag_certain_matches,
    flag_possible_matches,
    lookup,
    union_all,
)
from reelwright.settings import FilterSettings

KEPT = "kept"
_FILTER_FLAG_COLUMNS = ("in_ledger", "uid_excluded", "parent_excluded", "phrase_no")


@dataclass(frozen=True)
class ImportSources:
    """The five inputs of a catalog import."""

    provider_catalog: DataFrame
    import_ledger: DataFrame
    id_corrections: DataFrame
    excluded_uids: DataFrame
    excluded_parents: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        """Return the names of the sources."""
        return [source.name for source in fields(cls)]


def _with_exclusion_flags(
    catalog: DataFrame, uids: DataFrame, parents: DataFrame
) -> DataFrame:
    """Join the catalog to both exclusion lists. In batch mode, rows definitely absent from a list bypass its join."""
    flag_aggs = F.expr("any(from_ledger) AS in_ledger"), F.expr(
        "any(NOT from_ledger) AS uid_excluded"
    )
    uid_flags = uids.groupBy("uid").agg(*flag_aggs)
    parent_flags = parents.distinct()
    if catalog.isStreaming:
        return lookup(
            lookup(catalog, uid_flags, ["uid"]), parent_flags, ["serial_parent_id"]
        )
    flagged = flag_possible_matches(catalog, uids, "uid", "_by_uid")
    flagged = flag_possible_matches(flagged, parents, "serial_parent_id", "_by_parent")
    parent_joined = lookup(
        flagged.filter("_by_parent"), parent_flags, ["serial_parent_id"]
    )
    joined = lookup(
        union_all([parent_joined, flagged.filter("_by_uid AND NOT _by_parent")]),
        uid_flags,
        ["uid"],
    )
    return union_all([joined, flagged.filter("NOT _by_uid AND NOT _by_parent")]).drop(
        "_by_uid", "_by_parent"
    )


def with_filter_flags(sources: ImportSources, phrases: Sequence[str]) -> DataFrame:
    """Add the columns that the filter rules depend on to the catalog.

    These are the flags ``in_ledger``, ``uid_excluded`` and ``parent_excluded`` (null means false), and
    ``phrase_no``, the 1-based index of the first of ``phrases`` found in the title. The ledger and the uid list are
    first merged into one row per uid, so the wide catalog is joined on uid only once and duplicate entries
    cause no fan-out. Null ids never match.
    """
    imported_uids = sources.import_ledger.selectExpr(
        "uri AS uid", "true AS from_ledger"
    )
    uids = imported_uids.union(sources.excluded_uids.selectExpr("uid", "false"))
    parents = sources.excluded_parents.selectExpr(
        "parent_id AS serial_parent_id", "true AS parent_excluded"
    )
    flagged = _with_exclusion_flags(sources.provider_catalog, uids, parents)
    title = F.col("title")
    phrase_indexes = [
        F.when(title.contains(phrase), index)
        for index, phrase in enumerate(phrases, start=1)
    ]
    return flagged.withColumn(
        "phrase_no", F.coalesce(*phrase_indexes, F.expr("int(NULL)"))
    )


def flag_imported(sources: ImportSources) -> DataFrame:
    """Flag catalog rows that the ledger definitely excludes as ``imported``, shuffling only the uids.

    The flag covers most rows that the ledger excludes, so those can skip the full-row join with the exclusion lists.
    """
    imported_uids = sources.import_ledger.selectExpr("uri AS uid")
    flagged = flag_certain_matches(
        sources.provider_catalog, imported_uids, "uid", "imported"
    )
    return flagged.withColumn("imported", F.col("imported") & ~is_parent())


def filter_outcome(settings: FilterSettings) -> Column:
    """Return the first rule that excludes a listing, or 'kept'. Requires the filter flag columns.

    A series parent row is retained even if it was already imported, because new episodes inherit their titles
    and external id from it.
    """
    is_imported = F.col("in_ledger") & ~(is_parent() & settings.keep_parents)
    is_documentary = (F.col("genre") == settings.documentary_genre) & (
        F.col("country") == settings.documentary_country
    )
    return (
        F.when(is_imported, "imported")
        .when(F.isnotnull("phrase_no"), "keyword")
        .when(F.col("uid_excluded"), "excluded_uid")
        .when(F.col("parent_excluded"), "excluded_parent")
        .when(is_documentary & settings.drop_documentaries, "documentary")
        .otherwise(KEPT)
    )


def audit_listings(
    sources: ImportSources, settings: FilterSettings = FilterSettings()
) -> DataFrame:
    """Add the audit columns ``outcome``, ``keyword_no`` and ``parent_exempt`` to the catalog."""
    is_exempt = F.expr("in_ledger IS TRUE") & is_parent() & settings.keep_parents
    return (
        with_filter_flags(sources, settings.excluded_phrases)
        .withColumns({"outcome": filter_outcome(settings), "parent_exempt": is_exempt})
        .selectExpr(
            f"* EXCEPT ({', '.join(_FILTER_FLAG_COLUMNS)})",
            "if(outcome = 'keyword', phrase_no, NULL) AS keyword_no",
        )
    )


def kept_listings(
    sources: ImportSources, settings: FilterSettings = FilterSettings()
) -> DataFrame:
    """Return the catalog rows that pass every filter rule. The catalog may be a streaming DataFrame."""
    return (
        with_filter_flags(sources, settings.excluded_phrases)
        .filter(filter_outcome(settings) == KEPT)
        .drop(*_FILTER_FLAG_COLUMNS)
    )


def split_by_type(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into movies and series, treating every non-movie row as a series row."""
    return listings.filter(is_movie()), listings.filter(~is_movie())
