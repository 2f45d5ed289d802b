"""DuckDB SQL for the final tables of the queries in :mod:`reelwright.queries.streams`."""

from reelwright.queries.importing_sql import (
    CATALOG_IMPORT,
    CONFORM_MOVIES,
    IMPORT_RUN_METRICS,
    SUCCESSIVE_IMPORTS,
)
from reelwright.queries.intake_sql import EXPORTS, LANDED_FILE_AUDIT
from reelwright.queries.metadata_sql import OUTCOME_COLUMNS, build_lookup_sql
from reelwright.queries.quality_sql import VIOLATION_CONDITIONS
from reelwright.queries.sql_fragments import IS_MOVIE, IS_PARENT, meets_threshold_sql

STREAM_MOVIE_IMPORT = f"SELECT * FROM ({CATALOG_IMPORT}) WHERE type = 1"

STREAM_MOVIE_IMPORT_STEPS = f"""
SELECT * EXCLUDE (phase) FROM ({IMPORT_RUN_METRICS}) WHERE phase = 'transform' AND operation <> 'series_formatting'
"""

STREAM_MOVIE_ENRICHMENT = f"""
SELECT row_no, id AS uid, {OUTCOME_COLUMNS}, record_id AS imdb_id, {meets_threshold_sql("enrichment_confidence", 0.7)} AS accepted
FROM ({build_lookup_sql(f"SELECT *, 'movie' AS content_type FROM ({CONFORM_MOVIES})")})
"""

STREAM_EPISODE_PARENT_JOIN = f"""
SELECT e.row_no, e.serial_parent_id AS series_id,
    CASE WHEN p.row_no < e.row_no THEN 'ready' WHEN p.row_no > e.row_no THEN 'waited' ELSE 'orphan' END AS status,
    p.row_no AS parent_row_no, if(p.row_no IS NULL, e.title, p.title) AS title,
    if(p.row_no IS NULL, e.title_en, p.title_en) AS title_en
FROM provider_catalog e
LEFT JOIN (SELECT DISTINCT ON (uid) * FROM provider_catalog WHERE {IS_PARENT} ORDER BY row_no) p
    ON p.uid = e.serial_parent_id
WHERE NOT (e.{IS_PARENT}) AND e.serial_parent_id IS NOT NULL
"""

STREAM_CATALOG_UPSERT = """
SELECT uid, row_no, listed_at, title, title_en, type, imdb_url, count(*) OVER (PARTITION BY uid) AS deliveries
FROM provider_catalog WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY listed_at DESC NULLS LAST, row_no DESC) = 1
"""

STREAM_DAILY_VALIDATION = f"""
SELECT listed_at::DATE AS day, count(*) AS row_count,
    {", ".join(f"count(*) FILTER ({condition}) AS {rule}" for rule, condition in VIOLATION_CONDITIONS.items())},
    count(*) FILTER ({" OR ".join(f"({condition})" for condition in VIOLATION_CONDITIONS.values())}) AS bad_rows
FROM provider_catalog GROUP BY day
"""

STREAM_IMPORT_LAG = """
SELECT row_no, uid, listed_at, min(l.imported_at) AS imported_at,
    (epoch_us(min(l.imported_at)) - epoch_us(listed_at)) // 1000000 AS lag_seconds, count(uri) > 0 AS on_time
FROM provider_catalog
LEFT JOIN import_ledger l ON uri = uid AND l.imported_at BETWEEN listed_at AND listed_at + INTERVAL 7 DAY
WHERE uid IS NOT NULL AND listed_at IS NOT NULL
GROUP BY row_no, uid, listed_at
"""

STREAM_SERVICE_HEALTH = """
SELECT service, date_trunc('hour', received_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded, count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status IS NULL) AS timed_out,
    avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM service_responses) GROUP BY service, hour_start
"""

STREAM_IMPORT_METRICS = f"""
WITH counts AS MATERIALIZED (
    SELECT e.file_name, modified_at, good + bad AS records, good,
        count(*) FILTER (outcome <> 'imported') AS fresh,
        count(*) FILTER (outcome NOT IN ('imported', 'keyword')) AS titled,
        count(*) FILTER (outcome IN ('documentary', 'kept')) AS allowed,
        count(*) FILTER (outcome = 'kept') AS survivors,
        count(*) FILTER (outcome = 'kept' AND {IS_MOVIE}) AS movies,
        count(*) FILTER (delivered) AS delivered,
        count(*) FILTER (in_ledger AND {IS_PARENT}) AS parents
    FROM ({EXPORTS}) e JOIN ({LANDED_FILE_AUDIT}) USING (file_name, modified_at)
    LEFT JOIN ({SUCCESSIVE_IMPORTS}) USING (export_no)
    GROUP BY ALL
)
SELECT file_name, modified_at, operation, input_count, output_count, input_count - output_count AS removed_count,
    if(input_count = 0, 0, 100 * removed_count / input_count) AS removal_rate,
    if(operation = 'duplicate_removal', parents, NULL) AS parents_kept
FROM counts, LATERAL (VALUES
    ('parsing', records, good), ('duplicate_removal', good, fresh), ('title_filtering', fresh, titled),
    ('exclusion_lists', titled, allowed), ('documentary_filtering', allowed, survivors),
    ('data_splitting_movies', survivors, movies), ('data_splitting_series', survivors, survivors - movies),
    ('movie_formatting', movies, movies), ('series_formatting', survivors - movies, delivered - movies)
) steps(operation, input_count, output_count)
"""
