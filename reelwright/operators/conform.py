"""Conform listings to the import schema."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import link_id
from reelwright.functions.listings import import_content_type, is_parent
from reelwright.operators.filters import (
    ImportSources,
    flag_imported,
    kept_listings,
    split_by_type,
)
from reelwright.operators.keyed import (
    first_per_key,
    flag_possible_matches,
    lookup,
    prefilter_by_bloom,
    union_all,
)
from reelwright.runtime.staging import materialize
from reelwright.schemas import IMPORT_FIELDS, MOVIE_CODE, SERIES_CODE, TABLE_SCHEMAS
from reelwright.settings import ImportFormat, ImportSettings, SecondProviderSettings

# Import columns copied directly from a source column, for every listing type.
_COPIED = {
    "episodeNo": "serial_episode",
    "seasonNo": "serial_season",
    "url": "uid",
    "cover": "cover_image_url",
    "backdrop": "background_image_url",
}


def _project_import_columns(
    listings: DataFrame, fixed: ImportFormat, **expressions: str | int
) -> DataFrame:
    """Select ``row_no`` and the import columns; ``expressions`` supplies the SQL for type-specific columns."""
    constants = {
        "fileName": F.lit(fixed.file_name),
        "accessType": F.lit(fixed.access_type),
        "price": F.lit(fixed.price),
        "quality": F.lit(fixed.quality),
        "sourceId": F.lit(fixed.source_id),
        "externalLink": F.concat(F.lit(fixed.link_prefix), "uid"),
    }
    source_exprs = {**_COPIED, **expressions}
    select_exprs = [
        f"{source_exprs.get(name, name)} AS {name}" for name in IMPORT_FIELDS
    ]
    return listings.withColumns(constants).selectExpr("row_no", *select_exprs)


def conform_movies(
    movies: DataFrame, corrections: DataFrame, fixed: ImportFormat = ImportFormat()
) -> DataFrame:
    """Build an import row for each movie. ``movies`` may be a streaming DataFrame.

    The external id comes from the first correction for the uid (case-insensitive), falling back to
    the provider's link. In batch mode, movies that definitely have no correction bypass the join.
    """
    uid_key = F.lower("uid").alias("folded_uid")
    corrected_ids = corrections.select(
        uid_key, "row_no", link_id("correct_imdb").alias("corrected_id")
    )
    corrected_ids = first_per_key(corrected_ids, ["folded_uid"]).drop("row_no")
    keyed_movies = movies.select("*", uid_key, link_id("imdb_url").alias("linked_id"))
    if movies.isStreaming:
        joined = lookup(keyed_movies, corrected_ids, ["folded_uid"])
    else:
        flagged = flag_possible_matches(
            keyed_movies, corrections.select(uid_key), "folded_uid", "_listed"
        )
        joined = union_all(
            [
                lookup(flagged.filter("_listed"), corrected_ids, ["folded_uid"]),
                flagged.filter("NOT _listed"),
            ]
        )
    return _project_import_columns(
        joined,
        fixed,
        id="uid",
        titleEn="title_en",
        ImdbId="coalesce(corrected_id, linked_id)",
        type=MOVIE_CODE,
    )


def _get_series_attributes(series: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the first ``parent`` row and the first ``correction`` for each referenced parent id."""
    parent_ids = series.selectExpr("serial_parent_id AS uid")
    # Use an inner join because the optimizer would push a semi join below the Bloom filter.
    parents = lookup(
        prefilter_by_bloom(series, parent_ids, "uid"),
        parent_ids.distinct(),
        ["uid"],
        "inner",
    ).select(
        "uid",
        F.struct(
            "row_no", "title", "title_en", link_id("imdb_url").alias("imdb_id")
        ).alias("parent"),
    )
    corrected_ids = corrections.select(
        "uid",
        F.struct("row_no", link_id("correct_imdb").alias("imdb_id")).alias(
            "correction"
        ),
    )
    return (
        parents.unionByName(corrected_ids, allowMissingColumns=True)
        .groupBy(F.col("uid").alias("serial_parent_id"))
        .agg(F.min("parent").alias("parent"), F.min("correction").alias("correction"))
    )


def _filter_episodes(series: DataFrame) -> DataFrame:
    """Drop series parent rows, unless their uid is also listed as an episode."""
    episodes = series.filter(~is_parent())
    parents_as_episodes = lookup(
        series.filter(is_parent()),
        episodes.select("uid").distinct(),
        ["uid"],
        "left_semi",
    )
    return episodes.unionByName(parents_as_episodes)


def conform_episodes(
    series: DataFrame, corrections: DataFrame, fixed: ImportFormat = ImportFormat()
) -> DataFrame:
    """Build an import row for each episode, using its series' id, titles and external id.

    Parents are looked up in ``series`` only; an orphan episode keeps its own titles. The external id
    comes from the parent's correction, falling back to the parent's link, never the episode's link.
    """
    return _project_import_columns(
        lookup(
            _filter_episodes(series),
            _get_series_attributes(series, corrections),
            ["serial_parent_id"],
        ),
        fixed,
        id="coalesce(serial_parent_id, uid)",
        title="if(parent IS NULL, title, parent.title)",
        titleEn="if(parent IS NULL, title_en, parent.title_en)",
        ImdbId="coalesce(correction.imdb_id, parent.imdb_id)",
        type=SERIES_CODE,
    )


def conform_listings(
    listings: DataFrame, corrections: DataFrame, fixed: ImportFormat = ImportFormat()
) -> DataFrame:
    """Return the import rows for all movies and episodes in ``listings``."""
    movies, series = split_by_type(listings)
    return conform_movies(movies, corrections, fixed).union(
        conform_episodes(series, corrections, fixed)
    )


def apply_id_corrections(
    rows: DataFrame, id_sources: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Recompute each import row's ``ImdbId`` with new corrections, keeping the previous value as ``old_ImdbId``.

    ``id_sources`` holds the rows' source listings; only their id, type, parent and link columns are required.
    """
    listings = id_sources.to(TABLE_SCHEMAS["provider_catalog"])
    corrected_ids = conform_listings(listings, corrections).select("row_no", "ImdbId")
    return rows.withColumnRenamed("ImdbId", "old_ImdbId").join(corrected_ids, "row_no")


def clear_description_columns(sources: ImportSources) -> ImportSources:
    """Null out plots and image URLs, which dominate the catalog's size, for jobs that don't output them."""
    null_columns = dict.fromkeys(
        ("cover_image_url", "background_image_url", "plot"), F.expr("string(NULL)")
    )
    return replace(
        sources, provider_catalog=sources.provider_catalog.withColumns(null_columns)
    )


def import_rows(
    sources: ImportSources, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Filter and conform a catalog, returning ``row_no`` and the import columns of each new, eligible listing."""
    prefiltered = replace(
        sources,
        provider_catalog=flag_imported(sources).filter("NOT imported").drop("imported"),
    )
    eligible = kept_listings(prefiltered, settings.filters).drop(
        "genre", "country", "listed_at"
    )
    return conform_listings(
        materialize(eligible, "kept-listings"), sources.id_corrections, settings.format
    )


def build_lookup_subjects(rows: DataFrame) -> DataFrame:
    """Deduplicate import rows to one per movie or series, so that each is looked up once.

    Each subject keeps the values of its first row, plus its number of rows as ``row_count``.
    """
    subject_rows = rows.filter(F.isnotnull("id")).select(
        import_content_type(),
        *[
            "id",
            "row_no",
            "title",
            "titleEn",
            "ImdbId",
            "url",
            "externalLink",
            "episodeNo",
            "seasonNo",
        ],
    )
    return first_per_key(subject_rows, ["content_type", "id"], count_as="row_count")


def second_provider_content_type(settings: SecondProviderSettings) -> Column:
    """Map the second provider's ``type`` to ``content_type``; unrecognized types become null."""
    provider_type = F.col("type")
    mapped = F.when(provider_type == settings.movie_type, "movie").when(
        provider_type == settings.series_type, "series"
    )
    return mapped.alias("content_type")


def conform_second_catalog(
    catalog: DataFrame, settings: SecondProviderSettings = SecondProviderSettings()
) -> DataFrame:
    """Filter the second provider's catalog by rating and audience, and add its constant columns."""
    below_min_rating = F.coalesce(F.col("rating") < settings.min_rating, F.lit(False))
    excluded_audience = F.col("audience").eqNullSafe("kids") & settings.exclude_kids
    return catalog.filter(~below_min_rating & ~excluded_audience).withColumns(
        {
            "content_type": second_provider_content_type(settings),
            "platform": F.lit(settings.provider),
            "subscription_required": F.lit(settings.subscription_required),
            "hd_available": F.lit(settings.hd_available),
            "source_id": F.lit(settings.source_id),
        }
    )
