"""DuckDB SQL for the queries in :mod:`reelwright.queries.quality`."""

from reelwright.queries.sql_fragments import (
    CONTENT_TYPE,
    IS_MOVIE,
    IS_PARENT,
    IS_MOVIE_OR_SERIES,
    LISTING_COLUMNS,
    WHITESPACE_CHARS,
    normalize_key_sql,
)

VIOLATION_CONDITIONS = {
    "null_uid": "uid IS NULL",
    "missing_title": "title IS NULL",
    "invalid_type": "type IS NULL OR type NOT IN ('movie', 'serie')",
    "parent_with_parent": f"{IS_PARENT} AND serial_parent_id IS NOT NULL",
    "invalid_imdb_url": "NOT contains(imdb_url, 'titles.example')",
}
_MISSING_PARENT_ID = f"serial_parent_id IS NULL AND NOT ({IS_PARENT})"


def _build_violation_queries() -> list[str]:
    queries = [
        "SELECT 'import_ledger' AS dataset, 'required_columns' AS rule, 0::BIGINT AS violations"
    ]
    for table in ("provider_catalog", "id_corrections", "excluded_uids"):
        rules = {"null_uid": "uid IS NULL"}
        if table == "provider_catalog":
            rules = {
                **VIOLATION_CONDITIONS,
                "missing_type": "type IS NULL",
                "without_parent": _MISSING_PARENT_ID,
            }
        queries += [
            f"SELECT '{table}', '{rule}', count(*) FROM {table} WHERE {condition}"
            for rule, condition in rules.items()
        ]
        queries.append(
            f"SELECT '{table}', 'duplicate_uid', count(*) - count(DISTINCT [uid]) FROM {table}"
        )
        queries.append(f"SELECT '{table}', 'required_columns', 0")
    return queries


CATALOG_VALIDATION_REPORT = f"""
SELECT *, violations = 0 AS passed,
    CASE WHEN rule = 'invalid_type' THEN (
        SELECT string_agg(DISTINCT type, ',' ORDER BY type) FROM provider_catalog WHERE type NOT IN ('movie', 'serie')
    ) END AS detail
FROM ({" UNION ALL ".join(_build_violation_queries())})
"""

CATALOG_QUARANTINE = " UNION ALL ".join(
    f"""SELECT row_no, '{rule}' AS rule, uid
    FROM (SELECT *, min(row_no) OVER (PARTITION BY uid) AS first_no FROM provider_catalog) WHERE {condition}"""
    for rule, condition in {
        **VIOLATION_CONDITIONS,
        "duplicate_uid": "row_no > first_no",
        "episode_without_parent": f"{_MISSING_PARENT_ID} AND NOT ({IS_MOVIE})",
    }.items()
)

CATALOG_KEEP_FIRST = f"""
SELECT c.uid, c.row_no, c.title, c.type, c.imdb_url, g.dropped, g.versions
FROM provider_catalog c JOIN (
    SELECT min(row_no) AS row_no, count(*) - 1 AS dropped, count(DISTINCT row({LISTING_COLUMNS})) AS versions
    FROM provider_catalog GROUP BY uid
) g USING (row_no)
"""

CATALOG_TYPE_SPLIT = f"""
SELECT type, if({IS_MOVIE}, 'movies', 'series') AS split, {VIOLATION_CONDITIONS["invalid_type"]} AS unexpected,
    count(*) AS row_count, count(*) FILTER ({IS_PARENT}) AS parent_rows,
    count(DISTINCT serial_parent_id) AS distinct_series
FROM provider_catalog GROUP BY type
"""

SEASON_IMPORT_GAPS = f"""
WITH numbers AS (
    SELECT serial_parent_id, serial_season, serial_episode, count(*) AS copies,
        bool_or(uid IN (SELECT uri FROM import_ledger)) AS is_imported,
        row_number() OVER (PARTITION BY serial_parent_id, serial_season ORDER BY serial_episode) AS place
    FROM provider_catalog
    WHERE serial_parent_id IS NOT NULL AND serial_season IS NOT NULL AND serial_episode >= 1 AND NOT ({IS_PARENT})
    GROUP BY serial_parent_id, serial_season, serial_episode
)
SELECT serial_parent_id, serial_season, count(*) AS listed, max(serial_episode) AS last_episode,
    max(serial_episode) - count(*) AS missing, (min(place) FILTER (place < serial_episode))::INT AS first_missing,
    count(*) FILTER (copies > 1) AS repeated, count(*) FILTER (is_imported) AS imported
FROM numbers GROUP BY serial_parent_id, serial_season
"""

PROVIDER_OVERLAP = f"""
WITH offers AS (
    SELECT title_en AS title, {CONTENT_TYPE} AS content_type, true AS is_main, NULL::DOUBLE AS rating
    FROM provider_catalog WHERE {IS_MOVIE_OR_SERIES}
    UNION ALL
    SELECT title, if(type = 'Movie', 'movie', 'series'), false, rating
    FROM second_catalog WHERE type IN ('Movie', 'TV Show')
)
SELECT title_key, content_type,
    CASE WHEN bool_and(is_main) THEN 'main_only' WHEN bool_or(is_main) THEN 'both' ELSE 'second_only' END AS presence,
    count(*) FILTER (is_main) AS main_rows, count(*) FILTER (NOT is_main) AS second_rows, max(rating) AS best_rating
FROM (SELECT *, regexp_replace({normalize_key_sql("title")}, '[{WHITESPACE_CHARS}]+', ' ', 'g') AS title_key FROM offers)
WHERE title_key NOT IN ('', 'nan')
GROUP BY title_key, content_type
"""

# Exact baselines for the two sketch-based approximate queries.
EXACT_CATALOG_PROFILE = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_values
    FROM provider_catalog WHERE {condition}"""
    for split, condition in {
        "movies": IS_MOVIE,
        "series": f"NOT ({IS_MOVIE})",
        "all": "true",
    }.items()
    for column in ("uid", "serial_parent_id", "title", "title_en", "imdb_url")
)
EXACT_SERIES_SIZES = """
SELECT serial_parent_id, count(*) AS row_count FROM provider_catalog WHERE serial_parent_id IS NOT NULL GROUP BY 1
"""
