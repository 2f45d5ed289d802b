"""Catalog profiling: duplicates, types, episode gaps, heavy-hitter series, and overlap with another provider."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.listings import (
    has_known_type,
    is_movie,
    is_parent,
    is_movie_or_series,
    listing_content_type,
)
from reelwright.functions.text import collapse_whitespace, title_key
from reelwright.operators.conform import (
    conform_listings,
    second_provider_content_type,
    clear_description_columns,
)
from reelwright.operators.filters import (
    KEPT,
    ImportSources,
    filter_outcome,
    with_filter_flags,
)
from reelwright.operators.keyed import union_all
from reelwright.runtime.staging import materialize, create_small_df
from reelwright.schemas import LISTING_FIELDS, MOVIE_CODE, SERIES_CODE
from reelwright.settings import FilterSettings, SecondProviderSettings

PROFILED_COLUMNS = ("uid", "serial_parent_id", "title", "title_en", "imdb_url")


def split_name() -> Column:
    """Return a listing's ``split``: 'movies' or 'series'."""
    return F.when(is_movie(), "movies").otherwise("series").alias("split")


def deduplicate_listings(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the first row per uid, with counts of ``dropped`` rows and distinct ``versions``."""
    versions = catalog.groupBy(*LISTING_FIELDS).agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )
    return (
        versions.groupBy("uid")
        .agg(
            F.min_by(F.struct("row_no", *columns), "row_no").alias("first"),
            (F.sum("copies") - 1).alias("dropped"),
            F.count("*").alias("versions"),
        )
        .select("uid", "first.*", "dropped", "versions")
    )


def profile_types(listings: DataFrame) -> DataFrame:
    """Count rows, parent rows and distinct series per listing type. Requires a ``split`` column."""
    return listings.groupBy(
        "type", "split", (~has_known_type()).alias("unexpected")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_parent()).alias("parent_rows"),
        F.count_distinct("serial_parent_id").alias("distinct_series"),
    )


def compare_filter_settings(
    sources: ImportSources, settings: FilterSettings = FilterSettings()
) -> DataFrame:
    """Report import row counts for each combination of ``keep_parents`` and ``drop_documentaries``.

    The catalog is joined with the ledger and the filter lists once for all four variants.
    """
    variants = [
        replace(
            settings, keep_parents=keep_parents, drop_documentaries=drop_documentaries
        )
        for keep_parents, drop_documentaries in product((True, False), repeat=2)
    ]
    keep_flags = F.array(*[filter_outcome(variant) == KEPT for variant in variants])
    flagged = with_filter_flags(
        clear_description_columns(sources), settings.excluded_phrases
    ).withColumn("kept_in", keep_flags)
    flagged = materialize(
        flagged.filter(F.array_contains("kept_in", True)), "marked-listings"
    )

    is_episode = F.col("type") == SERIES_CODE
    reports = []
    for i, variant in enumerate(variants):
        filtered = flagged.filter(F.col("kept_in")[i])
        rows = union_all(
            [
                conform_listings(filtered, sources.id_corrections),
                filtered.selectExpr("1 AS survivor"),
            ]
        )
        reports.append(
            rows.agg(
                F.lit(variant.keep_parents).alias("keep_parents"),
                F.lit(variant.drop_documentaries).alias("drop_documentaries"),
                F.count("survivor").alias("survivors"),
                F.count_if(F.col("type") == MOVIE_CODE).alias("movies"),
                F.count_if(is_episode).alias("episodes"),
                F.count_if(is_episode & F.isnotnull("ImdbId")).alias(
                    "episodes_with_id"
                ),
                F.count_if(is_episode & F.isnotnull("titleEn")).alias(
                    "episodes_with_title_en"
                ),
            )
        )
    return union_all(reports)


def find_season_gaps(listings: DataFrame) -> DataFrame:
    """Count listed, missing, duplicated and imported episodes per season. Requires an ``in_ledger`` column.

    Each episode number also emits its successor as a candidate. The smallest unlisted candidate is
    the first gap, so a season of any length can be aggregated without sorting it.
    """
    season_keys = ["serial_parent_id", "serial_season"]
    episodes = listings.dropna(subset=season_keys).filter(
        ~is_parent() & (F.col("serial_episode") >= 1)
    )
    candidates = episodes.selectExpr(
        *season_keys,
        "in_ledger",
        "inline(array((bigint(serial_episode) AS number, true AS is_listed), "
        "(serial_episode + 1L AS number, false AS is_listed)))",
    )
    episode_stats = candidates.groupBy(*season_keys, "number").agg(
        F.count_if("is_listed").alias("copies"),
        F.expr("any(is_listed AND in_ledger)").alias("is_imported"),
    )
    season_stats = episode_stats.groupBy(*season_keys).agg(
        F.expr("count_if(copies > 0)").alias("listed"),
        F.expr("min(number)").alias("first_episode"),
        F.expr("int(max(number) - 1)").alias("last_episode"),
        F.expr("min(number) FILTER (WHERE copies = 0)").alias("first_gap"),
        F.expr("count_if(copies > 1)").alias("repeated"),
        F.count_if("is_imported").alias("imported"),
    )
    return season_stats.selectExpr(
        *season_keys,
        "listed",
        "last_episode",
        "last_episode - listed AS missing",
        "CASE WHEN first_episode > 1 THEN 1 WHEN first_gap < last_episode THEN int(first_gap) END AS first_missing",
        "repeated",
        "imported",
    )


def compute_provider_overlap(
    catalog: DataFrame,
    second_catalog: DataFrame,
    settings: SecondProviderSettings = SecondProviderSettings(),
) -> DataFrame:
    """Report which of the two providers offer each combination of English title and content type."""
    main_titles = catalog.filter(is_movie_or_series()).select(
        F.col("title_en").alias("title"),
        listing_content_type(),
        F.lit(True).alias("is_main"),
    )
    second_titles = second_catalog.select(
        "title",
        second_provider_content_type(settings),
        F.lit(False).alias("is_main"),
        "rating",
    )
    all_titles = union_all([main_titles, second_titles]).withColumn(
        "title_key", collapse_whitespace(title_key("title"))
    )
    title_counts = (
        all_titles.filter("content_type IS NOT NULL AND title_key NOT IN ('', 'nan')")
        .groupBy("title_key", "content_type")
        .agg(
            F.count_if("is_main").alias("main_rows"),
            F.count_if(~F.col("is_main")).alias("second_rows"),
            F.max("rating").alias("best_rating"),
        )
    )
    presence = "CASE WHEN second_rows = 0 THEN 'main_only' WHEN main_rows = 0 THEN 'second_only' ELSE 'both' END"
    return title_counts.selectExpr(
        "title_key",
        "content_type",
        f"{presence} AS presence",
        "main_rows",
        "second_rows",
        "best_rating",
    )


def _sketch_merge_group() -> Column:
    """Bucket the input partitions so that sketches are merged in two stages and no task receives them all."""
    return F.pmod(F.spark_partition_id(), 512).alias("merge_group")


def profile_distinct_values(
    catalog: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, precision: int = 15
) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column, per split and overall ('all').

    Builds HyperLogLog sketches of ``2 ** precision`` registers in one pass; 'all' merges the splits' sketches.
    """
    # Hash the values first, because sketches ignore empty strings.
    stat_exprs = [
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count, "
        f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {precision}) AS sketch)"
        for name in columns
    ]
    profile = (
        catalog.groupBy(split_name(), _sketch_merge_group())
        .agg(F.expr(f"array({', '.join(stat_exprs)})").alias("figures"))
        .withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .select("split", F.inline("figures"))
        .groupBy("split", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    expected_rows = create_small_df(
        catalog.sparkSession,
        product(("movies", "series", "all"), columns),
        "split string, column_name string",
    )
    return expected_rows.join(profile, expected_rows.columns, "left").fillna(0)


def find_heavy_hitter_series(
    catalog: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find series with more than ``1 / share_denominator`` of all episodes, using a frequent-items sketch.

    The count error is less than a tenth of that share and the cutoff is 75% of it, so every
    series above the share is reported and none below half of it is.
    """
    max_items_tracked = 40 * share_denominator
    totals = (
        catalog.filter("serial_parent_id IS NOT NULL")
        .groupBy(_sketch_merge_group())
        .agg(
            F.expr(
                f"approx_top_k_accumulate(serial_parent_id, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_series = totals.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * share_denominator})) AS (serial_parent_id, approx_rows)",
        "total_rows",
    )
    return top_series.filter(
        F.col("approx_rows") > F.col("total_rows") * 0.75 / share_denominator
    )
