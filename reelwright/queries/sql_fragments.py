"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is a reference implementation for verifying the Spark queries, so it favors simplicity over
scalability. Each table must be registered as a view with the same name.
"""

WHITESPACE_CHARS = r"\p{Z}\t\n\v\f\r\x{85}"

IS_MOVIE = "type IS NOT DISTINCT FROM 'movie'"
IS_PARENT = "serial_is_parent IS NOT DISTINCT FROM 'yes'"
IS_MOVIE_OR_SERIES = f"({IS_MOVIE} OR {IS_PARENT})"
CONTENT_TYPE = f"if({IS_MOVIE}, 'movie', 'series')"
LISTING_COLUMNS = (
    "uid, title, title_en, type, serial_is_parent, serial_parent_id, serial_episode, serial_season, "
    "genre, country, imdb_url, cover_image_url, background_image_url, plot"
)
ALL_CONTENT_TYPES = "(VALUES ('movie'), ('series'), ('all')) AS wanted(name)"


def trim_sql(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_key_sql(expr: str) -> str:
    """Normalize a string by trimming and lowercasing it."""
    return f"lower({trim_sql(expr)})"


def is_present_sql(expr: str) -> str:
    """Check that a value is not null, blank, 'NAN' or 'nan'."""
    return f"coalesce({trim_sql(expr)} <> '' AND {expr} NOT IN ('NAN', 'nan'), false)"


def null_if_missing_sql(expr: str) -> str:
    """Replace missing-value placeholders with null."""
    return f"nullif(nullif(nullif(nullif({expr}, ''), 'null'), 'None'), 'NAN')"


def trim_and_null_nan_sql(expr: str) -> str:
    """Trim a string, then replace 'nan' and 'NAN' with null."""
    return f"nullif(nullif({trim_sql(expr)}, 'nan'), 'NAN')"


def distinct_words_sql(expr: str, min_length: int = 1) -> str:
    """Tokenize a string into distinct words of at least ``min_length`` characters."""
    return f"list_distinct(regexp_extract_all({expr}, '[^{WHITESPACE_CHARS}]{{{min_length},}}'))"


def similarity(left: str, right: str, min_length: int = 3) -> str:
    """Score two normalized titles by exact match, then substring match, then word-level Jaccard similarity."""
    left_words = distinct_words_sql(left, min_length)
    right_words = distinct_words_sql(right, min_length)
    return f"""CASE WHEN coalesce({left}, '') = '' OR coalesce({right}, '') = '' THEN 0::DOUBLE
        WHEN {left} = {right} THEN 1
        WHEN contains({left}, {right}) OR contains({right}, {left}) THEN 0.8
        ELSE len(list_intersect({left_words}, {right_words}))
            / greatest(len(list_distinct({left_words} || {right_words})), 1) END"""


def content_type_sql(title_type: str) -> str:
    """Map a metadata title type to 'movie', 'series' or null."""
    return f"""CASE WHEN {title_type} IN ('movie', 'tvMovie') THEN 'movie'
        WHEN {title_type} IN ('tvSeries', 'tvMiniSeries') THEN 'series' END"""


def linked(url: str) -> str:
    """Extract the raw IMDb id following '/title/tt' in a URL, or null if absent."""
    suffix = f"substr({url}, strpos({url}, '/title/tt') + 9)"
    return f"if(contains({url}, '/title/tt'), split_part({suffix}, '/', 1), NULL)"


def normalize_imdb_id_sql(raw_id: str) -> str:
    """Normalize an IMDb id to 'tt' followed by digits, or null if malformed."""
    return f"'tt' || nullif(regexp_extract({trim_sql(raw_id)}, '^(?:tt)?([0-9]+)$', 1), '')"


def strip_leading_zeros_sql(expr: str) -> str:
    """Strip leading zeros from a digit string; zero and non-digit strings become null."""
    return (
        f"if(regexp_full_match({expr}, '[0-9]+'), nullif(ltrim({expr}, '0'), ''), NULL)"
    )


def meets_threshold_sql(score: str, threshold: float | str) -> str:
    """Check that ``score`` is at least ``threshold``, within floating-point tolerance."""
    return f"{score} >= {threshold} - 1e-12"
