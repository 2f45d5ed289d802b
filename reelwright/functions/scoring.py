"""Confidence and quality scores for lookups.

Weights are expressed as percentages and divided once at the end, which avoids floating-point
rounding errors in sums such as 0.7 and 0.8.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.similarity import key_similarity
from reelwright.functions.text import as_column, null_if_in, title_key
from reelwright.settings import TitleKinds

FIRST_PLAUSIBLE_YEAR = 1900
LAST_PLAUSIBLE_YEAR = 2030
HIGH_SCORE, LOW_SCORE = 0.8, 0.5
# Scores are ratios of small integers, so distinct scores differ by far more than this tolerance.
_FLOAT_TOLERANCE = 1e-12


def at_least(score: Column | str, threshold: Column | float) -> Column:
    """Check whether ``score >= threshold``, allowing for floating-point error."""
    return as_column(score) >= threshold - _FLOAT_TOLERANCE


def _points_if(condition: Column, points: float) -> Column:
    return F.when(condition, points).otherwise(0)


def map_content_type(title_type: Column | str, type_mapping: TitleKinds) -> Column:
    """Map a metadata title type to 'movie' or 'series'; null for unmapped types."""
    title_type = as_column(title_type)
    return F.when(title_type.isin(*type_mapping.movie), "movie").when(
        title_type.isin(*type_mapping.series), "series"
    )


def search_confidence(
    similarity: Column, start_year: Column, title_type: Column, type_mapping: TitleKinds
) -> Column:
    """Compute the confidence of a title search match: 60% similarity, 20% known year, 20% supported type."""
    is_supported_type = title_type.isin(*type_mapping.movie, *type_mapping.series)
    return (
        similarity * 60
        + _points_if(start_year != 0, 20)
        + _points_if(is_supported_type, 20)
    ) / 100


def quality_score(confidence: Column, fields: Sequence[str]) -> Column:
    """Compute the quality of a successful lookup: 30% for success, 30% confidence, 40% field completeness."""
    completeness_points = sum(
        _points_if(F.isnotnull(name), 40 / len(fields)) for name in fields
    )
    return (confidence * 30 + completeness_points + 30) / 100


def title_confidence(provider_title: Column | str, found_title: Column | str) -> Column:
    """Compute the similarity between the provider's title and the matched title, including short words."""
    left, right = (
        null_if_in(title_key(title), ("nan",))
        for title in (provider_title, found_title)
    )
    return key_similarity(left, right, word_length=1)


def year_confidence(year: Column) -> Column:
    """Return 1 for a year in the plausible range and 0.5 for an out-of-range or missing year."""
    return F.when(
        (year >= FIRST_PLAUSIBLE_YEAR) & (year < LAST_PLAUSIBLE_YEAR + 1), 1.0
    ).otherwise(0.5)


def type_confidence(is_unknown: Column, is_match: Column) -> Column:
    """Return 0.5 for an unknown type, 1 if it matches the content type, and 0.3 for a mismatch."""
    return F.when(is_unknown, 0.5).when(is_match, 1.0).otherwise(0.3)


def overall_confidence(
    title_score: Column, year_score: Column, type_score: Column
) -> Column:
    """Compute the weighted average of the title (50%), year (30%) and type (20%) scores."""
    return (title_score * 50 + year_score * 30 + type_score * 20) / 100
