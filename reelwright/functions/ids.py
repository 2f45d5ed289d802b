"""Parse and normalize external ids and numbers from providers and services."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import as_column, trim

_TITLE_URL_MARKER = "/title/tt"
CANONICAL_ID_WIDTH = 7


def _replace_full_match(text: Column, pattern: str, replacement: str) -> Column:
    """Apply ``replacement`` if the entire string matches ``pattern``; otherwise return null."""
    anchored_pattern = rf"^{pattern}\z"
    return F.when(
        text.rlike(anchored_pattern),
        F.regexp_replace(text, anchored_pattern, replacement),
    )


def link_id(link: Column | str) -> Column:
    """Extract the raw text between a link's first '/title/tt' and the next '/'; null if the marker is absent."""
    return F.when(
        as_column(link).contains(_TITLE_URL_MARKER),
        F.regexp_extract(link, f"{_TITLE_URL_MARKER}([^/]*)", 1),
    )


def service_id(raw_id: Column | str) -> Column:
    """Normalize an id to the metadata service's format, 'tt' followed by ASCII digits; null if invalid."""
    return _replace_full_match(trim(raw_id), "(?:tt)?([0-9]+)", "tt$1")


def strip_id_prefix(title_id: Column | str) -> Column:
    """Remove a leading 'tt'."""
    return F.regexp_replace(title_id, "^tt", "")


def padded_id(digits: Column) -> Column:
    """Left-pad an id with zeros to the canonical width. Longer ids are never truncated."""
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(CANONICAL_ID_WIDTH)), "0")


def strip_leading_zeros(digits: Column) -> Column:
    """Strip leading zeros from a string of ASCII digits; null for zero and for any other string."""
    return _replace_full_match(digits, "0*+([0-9]+)", "$1")


def title_number(raw_id: Column | str) -> Column:
    """Strip an id's outer whitespace, prefix and zero padding so it can be compared across sources."""
    return strip_leading_zeros(strip_id_prefix(trim(raw_id)))


def plain_number(text: Column | str) -> Column:
    """Parse an optionally signed decimal as a double. A plain cast would also accept 'NaN' and '12d'."""
    return F.regexp_extract(trim(text), r"^[+-]?[0-9]+(?:\.[0-9]+)?\z", 0).try_cast(
        "double"
    )


def numeric_id(text: Column | str) -> Column:
    """Extract the integer part of an id stored as a number, such as '0123.0'; null for 0 and malformed values."""
    return _replace_full_match(
        trim(text), r"(?:\+|(-))?0*+([0-9]+)(?:\.[0-9]+)?", "$1$2"
    )
