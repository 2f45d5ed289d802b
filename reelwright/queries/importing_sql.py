"""DuckDB SQL for the queries in :mod:`reelwright.queries.importing`."""

from itertools import product

from reelwright.queries.intake_sql import LANDED_LISTINGS
from reelwright.queries.quality_sql import CATALOG_QUARANTINE, CATALOG_VALIDATION_REPORT
from reelwright.queries.sql_fragments import (
    IS_MOVIE,
    IS_PARENT,
    IS_MOVIE_OR_SERIES,
    normalize_key_sql,
    linked,
)
from reelwright.schemas import IMPORT_FIELDS, TEXT
from reelwright.settings import EXCLUDED_PHRASES


def _audit_sql(
    catalog: str, keep_parents: bool = True, drop_documentaries: bool = True
) -> str:
    phrase_cases = " ".join(
        f"WHEN contains(title, '{phrase}') THEN {n}"
        for n, phrase in enumerate(EXCLUDED_PHRASES, 1)
    )
    return f"""
    SELECT *, CASE WHEN in_ledger AND NOT ({IS_PARENT} AND {keep_parents}) THEN 'imported'
        WHEN phrase_no IS NOT NULL THEN 'keyword'
        WHEN uid IN (SELECT uid FROM excluded_uids) THEN 'excluded_uid'
        WHEN serial_parent_id IN (SELECT parent_id FROM excluded_parents) THEN 'excluded_parent'
        WHEN {drop_documentaries} AND genre = 'مستند' AND country = 'ایران' THEN 'documentary'
        ELSE 'kept' END AS outcome
    FROM (
        SELECT *, coalesce(uid IN (SELECT uri FROM import_ledger), false) AS in_ledger, CASE {phrase_cases} END AS phrase_no
        FROM {catalog}
    )"""


def _import_columns(
    content_id: str, title: str, title_en: str, imdb_id: str, type_code: int
) -> str:
    return f"""r.row_no, {content_id} AS id, {title} AS title, {title_en} AS titleEn, 'پخش' AS fileName,
        r.serial_episode AS episodeNo, r.serial_season AS seasonNo, 'free' AS accessType, 0 AS price,
        'خودکار' AS quality, r.uid AS url, 8 AS sourceId, {imdb_id} AS ImdbId,
        'provider://movie?id=' || r.uid AS externalLink, {type_code} AS type, r.cover_image_url AS cover,
        r.background_image_url AS backdrop, r.plot"""


def _movie_rows_sql(listings: str) -> str:
    imdb_id = f"coalesce({linked('c.correct_imdb')}, {linked('r.imdb_url')})"
    return f"""
    SELECT {_import_columns("r.uid", "r.title", "r.title_en", imdb_id, 1)}
    FROM {listings} r LEFT JOIN id_corrections c ON lower(c.uid) = lower(r.uid)
    WHERE r.type = 'movie'
    QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY c.row_no) = 1"""


def _episode_rows_sql(listings: str) -> str:
    title, title_en = (
        f"if(p.row_no IS NULL, r.{column}, p.{column})"
        for column in ("title", "title_en")
    )
    imdb_id = f"coalesce({linked('c.correct_imdb')}, {linked('p.imdb_url')})"
    return f"""
    WITH series AS (SELECT * FROM {listings} WHERE NOT ({IS_MOVIE}))
    SELECT {_import_columns("coalesce(r.serial_parent_id, r.uid)", title, title_en, imdb_id, 2)}
    FROM series r
    LEFT JOIN (SELECT DISTINCT ON (uid) * FROM series ORDER BY row_no) p ON p.uid = r.serial_parent_id
    LEFT JOIN (SELECT DISTINCT ON (uid) * FROM id_corrections ORDER BY row_no) c ON c.uid = r.serial_parent_id
    WHERE NOT (r.{IS_PARENT}) OR r.uid IN (SELECT uid FROM series WHERE NOT ({IS_PARENT}))"""


def import_rows_sql(
    catalog: str, keep_parents: bool = True, drop_documentaries: bool = True
) -> str:
    """Build SQL that produces import rows from any relation with the catalog schema."""
    return f"""
    WITH kept AS MATERIALIZED (
        SELECT * FROM ({_audit_sql(catalog, keep_parents, drop_documentaries)}) WHERE outcome = 'kept'
    )
    ({_movie_rows_sql("kept")}) UNION ALL ({_episode_rows_sql("kept")})"""


CATALOG_IMPORT = import_rows_sql("provider_catalog")
CONFORM_MOVIES = _movie_rows_sql("provider_catalog")
CONFORM_EPISODES = _episode_rows_sql("provider_catalog")


def _with_delivered_flag(audit_query: str) -> str:
    has_episode = f"bool_or(outcome = 'kept' AND NOT {IS_MOVIE_OR_SERIES}) OVER (PARTITION BY export_no, uid) AND uid IS NOT NULL"
    is_delivered = (
        f"outcome = 'kept' AND ({IS_MOVIE} OR NOT ({IS_PARENT}) OR {has_episode})"
    )
    return f"SELECT *, {is_delivered} AS delivered FROM ({audit_query})"


# Audit the listings of each landed export against the ledger and the IDs delivered by earlier exports. Until an ID is
# delivered, its outcome depends only on its own rows in a file, so its first delivery can be found without iterating.
SUCCESSIVE_IMPORTS = _with_delivered_flag(f"""
SELECT * EXCLUDE (delivered, seen)
    REPLACE (in_ledger OR seen AS in_ledger, if(seen AND NOT ({IS_PARENT}), 'imported', outcome) AS outcome)
FROM (
    SELECT *, (uid IS NOT NULL AND export_no > min(export_no) FILTER (delivered) OVER (PARTITION BY uid)) IS TRUE seen
    FROM ({_with_delivered_flag(_audit_sql(f"({LANDED_LISTINGS})"))})
)""")


def lookup_subjects_sql(import_query: str) -> str:
    """Build SQL that deduplicates the rows of ``import_query`` to one per movie or series."""
    return f"""
    SELECT if(type = 1, 'movie', 'series') AS content_type, id, row_no, title, titleEn, ImdbId, url, externalLink,
        episodeNo, seasonNo, count(*) OVER (PARTITION BY type, id) AS row_count
    FROM ({import_query}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY row_no) = 1"""


LOOKUP_SUBJECTS = lookup_subjects_sql(CATALOG_IMPORT)

CATALOG_FILTER_AUDIT = f"""
SELECT row_no, uid, outcome, if(outcome = 'keyword', phrase_no, NULL) AS keyword_no,
    in_ledger AND {IS_PARENT} AS parent_exempt
FROM ({_audit_sql("provider_catalog")})
"""

IMPORT_SETTINGS_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT {keep_parents} AS keep_parents, {drop_documentaries} AS drop_documentaries,
        (SELECT count(*) FROM ({_audit_sql("provider_catalog", keep_parents, drop_documentaries)}) WHERE outcome = 'kept')
            AS survivors,
        count(*) FILTER (type = 1) AS movies, count(*) FILTER (type = 2) AS episodes,
        count(ImdbId) FILTER (type = 2) AS episodes_with_id,
        count(titleEn) FILTER (type = 2) AS episodes_with_title_en
    FROM ({import_rows_sql("provider_catalog", keep_parents, drop_documentaries)})"""
    for keep_parents, drop_documentaries in product((True, False), repeat=2)
)

_EXTRACT_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS operation, count(*) AS output_count FROM {table}"
    for table in (
        "provider_catalog",
        "import_ledger",
        "id_corrections",
        "excluded_uids",
        "excluded_parents",
    )
)

IMPORT_RUN_METRICS = f"""
WITH counts AS (
    SELECT count(*) AS listed,
        count(*) FILTER (outcome <> 'imported') AS fresh,
        count(*) FILTER (outcome NOT IN ('imported', 'keyword')) AS titled,
        count(*) FILTER (outcome IN ('documentary', 'kept')) AS allowed,
        count(*) FILTER (outcome = 'kept') AS survivors,
        count(*) FILTER (outcome = 'kept' AND {IS_MOVIE}) AS movies,
        count(*) FILTER (in_ledger AND {IS_PARENT}) AS parents,
        (SELECT count(*) FROM ({CATALOG_IMPORT}) WHERE type = 2) AS episodes
    FROM ({_audit_sql("provider_catalog")})
), steps AS (
    SELECT 'extract' AS phase, operation, NULL::BIGINT AS input_count, output_count FROM ({_EXTRACT_COUNTS})
    UNION ALL SELECT 'transform', 'duplicate_removal', listed, fresh FROM counts
    UNION ALL SELECT 'transform', 'title_filtering', fresh, titled FROM counts
    UNION ALL SELECT 'transform', 'exclusion_lists', titled, allowed FROM counts
    UNION ALL SELECT 'transform', 'documentary_filtering', allowed, survivors FROM counts
    UNION ALL SELECT 'transform', 'data_splitting_movies', survivors, movies FROM counts
    UNION ALL SELECT 'transform', 'data_splitting_series', survivors, survivors - movies FROM counts
    UNION ALL SELECT 'transform', 'movie_formatting', movies, movies FROM counts
    UNION ALL SELECT 'transform', 'series_formatting', survivors - movies, episodes FROM counts
    UNION ALL SELECT 'load', 'intermediate_movies', NULL, movies FROM counts
    UNION ALL SELECT 'load', 'intermediate_series', NULL, survivors - movies FROM counts
    UNION ALL SELECT 'load', 'final_movies', NULL, movies FROM counts
    UNION ALL SELECT 'load', 'final_series', NULL, episodes FROM counts
)
SELECT *, input_count - output_count AS removed_count,
    if(input_count = 0, 0, 100 * (input_count - output_count) / input_count) AS removal_rate,
    if(operation = 'duplicate_removal', (SELECT parents FROM counts), NULL) AS parents_kept
FROM (
    SELECT * FROM steps
    UNION ALL
    SELECT 'total', 'total_' || phase || 'ed', NULL, sum(output_count)::BIGINT
    FROM steps WHERE phase <> 'transform' GROUP BY phase
)
"""

CATALOG_IMPORT_GATED = f"""
WITH counted AS (
    SELECT (SELECT sum(violations)::BIGINT FROM ({CATALOG_VALIDATION_REPORT}) WHERE rule <> 'without_parent')
            + (SELECT count(*) FROM ({CATALOG_QUARANTINE}) WHERE rule = 'episode_without_parent') AS at_input,
        count(*) FILTER (title IS NULL) AS at_output,
        count(*) FILTER (type = 1) AS movies, count(*) FILTER (type = 2) AS series
    FROM ({CATALOG_IMPORT})
), found AS (SELECT *, at_input + at_output = 0 AS clean FROM counted)
SELECT 'strict' AS mode, if(clean, 'completed', 'failed') AS status, at_input AS input_violations,
    if(at_input = 0, at_output, NULL) AS output_violations,
    if(clean, movies, 0) AS movies_written, if(clean, series, 0) AS series_written
FROM found
UNION ALL SELECT 'lenient', 'completed', at_input, at_output, movies, series FROM found
UNION ALL SELECT 'unchecked', 'completed', NULL, NULL, movies, series FROM found
"""

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif(nullif({column}, ''), 'NAN') AS {column}"
    for column, dtype in IMPORT_FIELDS.items()
    if dtype == TEXT
)

MULTI_FORMAT_EXPORT = f"""
WITH movies AS ({CONFORM_MOVIES})
SELECT 'csv' AS format, * REPLACE ({_CSV_ROUND_TRIP_COLUMNS}) FROM movies
UNION ALL SELECT 'json', * FROM movies
UNION ALL SELECT 'parquet', * FROM movies
"""

SECOND_PROVIDER_IMPORT = """
SELECT title, type, rating, audience,
    CASE type WHEN 'Movie' THEN 'movie' WHEN 'TV Show' THEN 'series' END AS content_type,
    'second' AS platform, true AS subscription_required, true AS hd_available, 1 AS source_id
FROM second_catalog WHERE rating IS NULL OR rating >= 0
"""

# The error column is omitted because the failed provider's error message is not stable.
PROVIDER_COUNTS = f"""
SELECT 'main' AS provider, 'success' AS status,
    (SELECT sum(output_count)::BIGINT FROM ({_EXTRACT_COUNTS})) AS rows_extracted,
    count(*) AS rows_loaded, count(*) FILTER (type = 1) AS movies, count(*) FILTER (type = 2) AS series
FROM ({CATALOG_IMPORT})
UNION ALL SELECT 'broken', 'failed', NULL, NULL, NULL, NULL
UNION ALL
SELECT 'second', 'success', (SELECT count(*) FROM second_catalog), count(*),
    count(*) FILTER (content_type = 'movie'), count(*) FILTER (content_type = 'series')
FROM ({SECOND_PROVIDER_IMPORT})
"""

COMBINED_PROVIDER_CATALOG = f"""
SELECT 'main' AS provider, * REPLACE (type::VARCHAR AS type) FROM ({CATALOG_IMPORT})
UNION ALL BY NAME
SELECT 'second' AS provider, * FROM ({SECOND_PROVIDER_IMPORT})
"""


def _normalize_id(raw_id: str) -> str:
    numeric_id = f"'0' || ltrim(split_part({normalize_key_sql(raw_id)}, '.', 1), '0')"
    return f"if(regexp_full_match({normalize_key_sql(raw_id)}, '[0-9]+([.]0)?'), {numeric_id}, {normalize_key_sql(raw_id)})"


ID_LIST_RECONCILIATION = f"""
WITH entries AS (
    SELECT source, entry, count(*) AS entry_rows, {_normalize_id("entry")} AS folded FROM (
        SELECT 'import_ledger' AS source, uri AS entry FROM import_ledger
        UNION ALL SELECT 'excluded_uids', uid FROM excluded_uids
        UNION ALL SELECT 'excluded_parents', parent_id FROM excluded_parents
    ) WHERE entry IS NOT NULL GROUP BY ALL
), targets AS (
    SELECT is_parent, id, {_normalize_id("id")} AS folded,
        count(*) FILTER (row_no IN (SELECT row_no FROM ({CATALOG_IMPORT}))) AS imported
    FROM (
        SELECT row_no, false AS is_parent, uid AS id FROM provider_catalog
        UNION ALL SELECT row_no, true, serial_parent_id FROM provider_catalog
    ) GROUP BY ALL
)
SELECT source, entry, entry_rows,
    CASE WHEN bool_or(id = entry) THEN 'exact' WHEN count(id) = 1 THEN 'repairable'
        WHEN count(id) > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
    CASE status WHEN 'exact' THEN entry WHEN 'repairable' THEN min(id) END AS target,
    if(status = 'repairable', min(imported), 0) AS slipped_rows
FROM entries e LEFT JOIN targets t ON e.folded = t.folded AND is_parent = (source = 'excluded_parents')
GROUP BY source, entry, entry_rows
"""
