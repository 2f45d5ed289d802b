"""Classify catalog rows by listing type. The predicates never return null, so they can be negated safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.schemas import SERIES_CODE

# The provider's values for the two listing types.
MOVIE_TYPE, SERIES_TYPE = "movie", "serie"


def is_movie() -> Column:
    """Check whether the listing is a movie. Any other type, including null, is treated as part of a series."""
    return F.expr(f"type <=> '{MOVIE_TYPE}'")


def has_known_type() -> Column:
    """Check whether the listing has one of the provider's two types."""
    return F.expr(f"type <=> '{MOVIE_TYPE}' OR type <=> '{SERIES_TYPE}'")


def is_parent() -> Column:
    """Check whether the listing is the parent row of a series."""
    return F.expr("serial_is_parent <=> 'yes'")


def is_movie_or_series() -> Column:
    """Check whether the listing is a movie or a series parent, rather than an episode."""
    return is_movie() | is_parent()


def listing_content_type() -> Column:
    """Derive the ``content_type`` of a catalog row."""
    return F.when(is_movie(), "movie").otherwise("series").alias("content_type")


def import_content_type() -> Column:
    """Derive the ``content_type`` of an import row."""
    return (
        F.when(F.col("type") == SERIES_CODE, "series")
        .otherwise("movie")
        .alias("content_type")
    )
