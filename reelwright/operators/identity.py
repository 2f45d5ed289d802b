"""Entity resolution: cluster records of the same work by their shared external ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import link_id, numeric_id, strip_leading_zeros
from reelwright.functions.listings import is_movie_or_series
from reelwright.operators.database import ACTIVE_STATUS, clean_records
from reelwright.operators.graph import connected_components, with_component
from reelwright.operators.keyed import lookup, union_all
from reelwright.runtime.staging import materialize

GOLDEN_FIELDS = ("imdb_id", "title", "title_fa", "year", "rate")


def _prefix_with_kind(kind: str, value: Column | str) -> Column:
    """Prefix a value with its kind so that ids of different kinds cannot collide."""
    return F.concat(F.lit(f"{kind}:"), value)


def _extract_database_ids(content_db: DataFrame) -> DataFrame:
    return content_db.select(
        "content_id",
        _prefix_with_kind("database", "content_id").alias("record"),
        _prefix_with_kind("title", numeric_id("imdb_id")).alias("title_id"),
        _prefix_with_kind("tmdb", numeric_id("tmdb_id")).alias("other_id"),
    )


def _extract_provider_ids(catalog: DataFrame, corrections: DataFrame) -> DataFrame:
    works = catalog.filter(is_movie_or_series() & F.isnotnull("uid")).select(
        "uid", "imdb_url"
    )
    corrected = lookup(
        corrections.select("uid", "correct_imdb"),
        works.select("uid").distinct(),
        ["uid"],
        "left_semi",
    )
    return works.union(corrected).select(
        _prefix_with_kind("provider", "uid").alias("record"),
        _prefix_with_kind("title", strip_leading_zeros(link_id("imdb_url"))).alias(
            "title_id"
        ),
    )


def build_identity_clusters(
    catalog: DataFrame, corrections: DataFrame, content_db: DataFrame
) -> DataFrame:
    """Cluster provider works and database records that share ids, directly or transitively.

    Each ``cluster`` is identified by its smallest record id. ``title_numbers`` above one means that an
    incorrect id has merged different works. The graph's nodes are ids rather than records, so an id
    shared by many records is still a single node.
    """
    ids = union_all(
        [
            _extract_database_ids(content_db).drop("content_id"),
            _extract_provider_ids(catalog, corrections),
        ]
    ).distinct()
    primary_ids = ids.groupBy("record").agg(
        F.min(F.coalesce("title_id", "other_id", "record")).alias("group")
    )
    ids = materialize(lookup(ids, primary_ids, ["record"]), "record-ids")
    edges = ids.select(
        F.col("group").alias("a"), F.explode(F.array("title_id", "other_id")).alias("b")
    )
    clustered_ids = materialize(
        with_component(ids.drop("other_id"), "group", connected_components(edges)),
        "clusters",
    )
    clusters = clustered_ids.groupBy("group").agg(
        F.min("record").alias("cluster"),
        F.count_distinct("record").alias("members"),
        F.count_distinct("title_id").alias("title_numbers"),
    )
    return lookup(
        clustered_ids.select("record", "group").distinct(), clusters, ["group"]
    ).drop("group")


def group_editions(content_db: DataFrame) -> DataFrame:
    """Clean the records and assign the same ``group`` to those that share ids, directly or transitively."""
    ids = _extract_database_ids(content_db)
    components = connected_components(ids.selectExpr("title_id AS a", "other_id AS b"))
    primary_id = F.coalesce(
        _prefix_with_kind("title", "db_imdb_id"),
        _prefix_with_kind("tmdb", "db_tmdb_id"),
        _prefix_with_kind("database", "db_content_id"),
    )
    output_cols = [
        f"db_{name}"
        for name in ("content_id", "movie_status_id", "updated_at", *GOLDEN_FIELDS)
    ]
    return with_component(
        clean_records(content_db).select(*output_cols, primary_id.alias("group")),
        "group",
        components,
    )


def merge_editions(editions: DataFrame) -> DataFrame:
    """Merge each ``group`` into a golden record, taking each field's highest-priority non-null value.

    Active editions take priority, then the most recently updated, then those with the smallest id.
    """
    # Bitwise NOT reverses the id order and, unlike negation, can't overflow.
    priority = F.struct(
        F.col("db_movie_status_id").eqNullSafe(ACTIVE_STATUS),
        "db_updated_at",
        F.bitwise_not("db_content_id"),
    )
    return editions.groupBy("group").agg(
        F.min("db_content_id").alias("golden_id"),
        F.count("*").alias("members"),
        F.count_distinct("db_imdb_id").alias("imdb_ids"),
        *[
            F.max_by(f"db_{name}", F.when(F.isnotnull(f"db_{name}"), priority)).alias(
                name
            )
            for name in GOLDEN_FIELDS
        ],
    )
