"""Score lookups and build enriched rows from those that pass the quality filter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import scoring
from reelwright.functions.text import clean_title
from reelwright.operators.database import lookup_database, with_clean_records
from reelwright.operators.keyed import lookup
from reelwright.operators.metadata import MetadataSources, lookup_metadata, with_records
from reelwright.schemas import MOVIE_CODE, SERIES_CODE
from reelwright.settings import EnrichmentSettings

OUTCOME_COLUMNS = ["enrichment_success", "enrichment_method", "enrichment_confidence"]
CONFIDENCE_COLUMNS = [
    "title_match_confidence",
    "year_match_confidence",
    "type_match_confidence",
    "overall_confidence",
]
METADATA_QUALITY_COLUMNS = [
    "data_quality_score",
    "has_imdb_data",
    "has_cover_image",
    "has_rating",
]
DATABASE_QUALITY_COLUMNS = [
    "database_quality_score",
    "has_database_data",
    "has_database_cover",
    "has_database_rating",
    "has_database_plot",
]


def _with_scores(
    lookups: DataFrame, scores: Mapping[str, Column], flags: Mapping[str, Column]
) -> DataFrame:
    """Add the flags, the scores (0 for failed lookups) and the overall confidence."""
    success = F.col("enrichment_success")
    scored = lookups.withColumns(
        {
            **flags,
            **{
                name: F.when(success, score).otherwise(0.0)
                for name, score in scores.items()
            },
        }
    )
    return scored.withColumn(
        "overall_confidence",
        scoring.overall_confidence(*map(F.col, CONFIDENCE_COLUMNS[:3])),
    )


def lookup_and_score_metadata(
    subjects: DataFrame,
    sources: MetadataSources,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> DataFrame:
    """Look up each subject's metadata and add the flattened record with its scores. Failed lookups are retained."""
    return with_metadata_scores(
        with_records(lookup_metadata(subjects, sources, settings), sources), settings
    )


def with_metadata_scores(
    lookups: DataFrame, settings: EnrichmentSettings = EnrichmentSettings()
) -> DataFrame:
    """Score lookups that already include their flattened metadata record."""
    type_matches = scoring.map_content_type("imdb_type", settings.kinds) == F.col(
        "content_type"
    )
    expected_fields = [
        "imdb_primary_title",
        "imdb_start_year",
        "imdb_genres",
        "imdb_rating",
    ]
    return _with_scores(
        lookups,
        scores={
            "data_quality_score": scoring.quality_score(
                F.col("enrichment_confidence"), expected_fields
            ),
            "title_match_confidence": scoring.title_confidence(
                "titleEn", "imdb_primary_title"
            ),
            "year_match_confidence": scoring.year_confidence(F.col("imdb_start_year")),
            "type_match_confidence": scoring.type_confidence(
                F.isnull("imdb_type"), type_matches
            ),
        },
        flags={
            "has_imdb_data": F.col("enrichment_success"),
            "has_cover_image": F.isnotnull("imdb_cover_url"),
            "has_rating": F.isnotnull("imdb_rating"),
        },
    )


def lookup_and_score_database(
    subjects: DataFrame,
    content_db: DataFrame,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> DataFrame:
    """Look up each subject in the content database and add the cleaned record with its scores."""
    lookups = lookup_database(
        subjects, content_db, settings.single_candidate_confidence
    )
    type_code = F.coalesce("db_movie_type_id", F.lit(0))
    expected_code = F.when(F.col("content_type") == "movie", MOVIE_CODE).otherwise(
        SERIES_CODE
    )
    expected_fields = ["db_title", "db_year", "db_plot", "db_rate", "db_cover"]
    return _with_scores(
        with_clean_records(lookups, content_db),
        scores={
            "database_quality_score": scoring.quality_score(
                F.col("enrichment_confidence"), expected_fields
            ),
            "title_match_confidence": scoring.title_confidence("titleEn", "db_title"),
            "year_match_confidence": scoring.year_confidence(F.col("db_year")),
            "type_match_confidence": scoring.type_confidence(
                type_code == 0, type_code == expected_code
            ),
        },
        flags={
            "has_database_data": F.col("enrichment_success"),
            "has_database_cover": F.isnotnull("db_cover"),
            "has_database_rating": F.isnotnull("db_rate"),
            "has_database_plot": F.isnotnull("db_plot"),
        },
    )


def passes_quality_filter(threshold: float) -> Column:
    """Check that a lookup meets the confidence threshold and has an id and a title. A threshold of 0 passes all rows."""
    if threshold <= 0:
        return F.lit(True)
    has_id_and_title = ~F.col("id").isin("", "NAN") & (clean_title("title") != "")
    return F.coalesce(
        scoring.at_least("enrichment_confidence", threshold) & has_id_and_title,
        F.lit(False),
    )


def _build_enriched_rows(
    scored: DataFrame,
    record_prefix: str,
    quality_columns: Sequence[str],
    settings: EnrichmentSettings,
) -> DataFrame:
    series_columns = {
        "series_id": "id",
        "episode_no": "episodeNo",
        "season_no": "seasonNo",
    }
    valid_lookups = scored.filter(passes_quality_filter(settings.threshold))
    return valid_lookups.withColumns(
        {name: clean_title(name) for name in ("title", "titleEn")}
    ).selectExpr(
        "id AS provider_id",
        "title AS provider_title_persian",
        "titleEn AS provider_title_english",
        "url AS provider_url",
        "externalLink AS provider_external_link",
        "ImdbId AS provider_imdb_id",
        "content_type",
        *OUTCOME_COLUMNS,
        *[name for name in scored.columns if name.startswith(record_prefix)],
        *[
            f"if(content_type = 'series', {source}, NULL) AS {name}"
            for name, source in series_columns.items()
        ],
        *quality_columns,
        *(CONFIDENCE_COLUMNS if settings.include_confidence_scores else []),
    )


def build_metadata_enriched_rows(
    scored: DataFrame, settings: EnrichmentSettings = EnrichmentSettings()
) -> DataFrame:
    """Apply the quality filter to scored metadata lookups and project them to the enriched output schema."""
    return _build_enriched_rows(scored, "imdb_", METADATA_QUALITY_COLUMNS, settings)


def build_database_enriched_rows(
    scored: DataFrame, settings: EnrichmentSettings = EnrichmentSettings()
) -> DataFrame:
    """Apply the quality filter to scored database lookups and project them to the enriched output schema."""
    return _build_enriched_rows(scored, "db_", DATABASE_QUALITY_COLUMNS, settings)


def fan_out_to_episodes(
    rows: DataFrame, lookups: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from each series' single lookup onto all of its import rows."""
    episodes = rows.filter(
        (F.col("type") == SERIES_CODE) & F.isnotnull("id")
    ).selectExpr(
        "row_no",
        "id AS series_id",
        "url",
        "seasonNo AS season_no",
        "episodeNo AS episode_no",
    )
    series = lookups.filter("content_type = 'series'").selectExpr(
        "id AS series_id", "row_count AS series_episodes", *columns
    )
    return lookup(episodes, series, ["series_id"]).select(
        *episodes.columns, "series_episodes", *columns
    )
