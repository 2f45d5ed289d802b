"""DuckDB SQL for the queries in :mod:`reelwright.queries.stores`."""

from reelwright.queries.database_sql import SCORED_SUBJECTS
from reelwright.queries.importing_sql import (
    CATALOG_IMPORT,
    SUCCESSIVE_IMPORTS,
    import_rows_sql,
    lookup_subjects_sql,
)
from reelwright.queries.intake_sql import (
    DATASET_RESPONSE_DECODE,
    EXPORTS,
    FIRST_LANDED_LISTINGS,
    TITLE_REPLIES,
    landed_catalog,
)
from reelwright.queries.metadata_sql import (
    CURRENT_DOCUMENTS,
    OUTCOME_COLUMNS,
    build_lookup_sql,
)
from reelwright.queries.search_sql import all_similarities_sql
from reelwright.queries.sql_fragments import LISTING_COLUMNS, is_present_sql

LEDGER_UPSERT = f"""
SELECT uri, min(imported_at) AS imported_at, false AS inserted FROM import_ledger WHERE uri IS NOT NULL GROUP BY uri
UNION ALL
SELECT url, TIMESTAMP '2025-07-01', true
FROM (SELECT url FROM ({CATALOG_IMPORT}) EXCEPT SELECT uri FROM import_ledger) WHERE url IS NOT NULL
"""

LEDGER_ROLLBACK_RUN = f"""
WITH listings AS MATERIALIZED ({SUCCESSIVE_IMPORTS}),
added AS (
    SELECT export_no::INT AS run_no, uid AS uri, file_name, count(*) AS delivered_rows, export_no = 1 AS withdrawn
    FROM listings WHERE delivered AND NOT in_ledger AND uid IS NOT NULL GROUP BY export_no, uid, file_name
)
FROM added
UNION ALL SELECT DISTINCT 0, uri, NULL, NULL, false FROM import_ledger WHERE uri IS NOT NULL
UNION ALL SELECT export_no::INT + 1, url, file_name, count(*), false
FROM ({import_rows_sql(landed_catalog(1))}), ({EXPORTS})
WHERE age = 1 AND url IN (SELECT uri FROM added WHERE withdrawn) GROUP BY export_no, url, file_name
"""

CATALOG_HISTORY = f"""
WITH exports AS ({EXPORTS}), runs AS (
    SELECT {LISTING_COLUMNS}, min(export_no) AS first_no, max(export_no) AS last_no
    FROM (
        SELECT *, export_no - row_number() OVER (PARTITION BY {LISTING_COLUMNS} ORDER BY export_no) AS run
        FROM ({FIRST_LANDED_LISTINGS})
    ) GROUP BY {LISTING_COLUMNS}, run
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY first_no)::INT AS version,
    opening.modified_at AS valid_from, closing.modified_at AS valid_to, (last_no - first_no + 1)::INT AS files,
    title, title_en, imdb_url
FROM runs
JOIN exports opening ON opening.export_no = first_no
LEFT JOIN exports closing ON closing.export_no = last_no + 1
"""

METADATA_STORE_UPSERT = f"""
WITH stored AS ({CURRENT_DOCUMENTS}), updates AS (
    SELECT u.*, if(s.id IS NULL, 'inserted', 'updated') AS action
    FROM (
        SELECT DISTINCT ON (id) * FROM ({TITLE_REPLIES}) WHERE outcome = 'valid'
        ORDER BY received_at DESC, response_no DESC
    ) u LEFT JOIN stored s ON s.id = u.id
    WHERE s.id IS NULL OR u.received_at > s.fetched_at
)
SELECT id, action, received_at AS as_of, primary_title, start_year, rating.vote_count FROM updates
UNION ALL
SELECT id, 'kept', fetched_at, primary_title, start_year, rating.vote_count FROM stored ANTI JOIN updates USING (id)
"""

_LATEST_SUBJECT_COLUMNS = ", ".join(
    f"if(n.id IS NULL, o.{source}, n.{source}) AS {name}"
    for name, source in {
        "enrichment_method": "enrichment_method",
        "enrichment_confidence": "enrichment_confidence",
        "imdb_id": "record_id",
    }.items()
)

INCREMENTAL_ENRICHMENT = f"""
SELECT content_type, id,
    CASE WHEN o.id IS NULL THEN 'new' WHEN n.id IS NULL THEN 'retired'
        WHEN [o.title, o.titleEn, o.ImdbId] IS NOT DISTINCT FROM [n.title, n.titleEn, n.ImdbId] THEN 'reused'
        ELSE 'refreshed' END AS action,
    {_LATEST_SUBJECT_COLUMNS}
FROM ({build_lookup_sql(lookup_subjects_sql(import_rows_sql(landed_catalog(2))))}) o
FULL JOIN ({build_lookup_sql(lookup_subjects_sql(import_rows_sql(landed_catalog(1))))}) n USING (content_type, id)
"""

CONTENT_DB_ID_BACKFILL = f"""
WITH eligible AS MATERIALIZED (
    SELECT content_id, title AS title_en, if(movie_type_id = 1, 'movie', 'series') AS content_type
    FROM content_db
    WHERE movie_status_id = 1 AND movie_type_id IN (1, 2) AND NOT regexp_matches(coalesce(imdb_id, ''), '[1-9]')
        AND {is_present_sql("title")} AND title NOT IN ('null', 'None')
), matches AS (
    SELECT content_id, count(id) AS found, min(id) AS found_id
    FROM eligible LEFT JOIN (FROM ({all_similarities_sql("FROM eligible")}) WHERE similarity = 1)
        USING (title_en, content_type)
    GROUP BY content_id
)
SELECT content_id,
    CASE WHEN found = 1 THEN 'filled' WHEN found > 1 THEN 'ambiguous' WHEN found = 0 THEN 'unmatched'
        ELSE 'skipped' END AS action,
    if(found = 1, regexp_replace(found_id, '^tt', ''), imdb_id) AS imdb_id
FROM content_db LEFT JOIN matches USING (content_id)
"""

_SYNCED_COLUMNS = (
    "imdb_id",
    "title",
    "title_fa",
    "year",
    "rate",
    "movie_status_id",
    "mpaa",
)
_LAST_FETCHED_COLUMNS = ", ".join(
    f"(last({name} ORDER BY received_at, response_no, row_index) FILTER ({name} IS NOT NULL))"
    f"::{'INT' if name == 'movie_status_id' else 'VARCHAR'} AS {name}"
    for name in _SYNCED_COLUMNS
)

DATABASE_SYNC_RUN = f"""
WITH merged AS MATERIALIZED (
    SELECT s.* REPLACE ({", ".join(f"coalesce(f.{name}, s.{name}) AS {name}" for name in ("content_id", *_SYNCED_COLUMNS))}),
        if(s.content_id IS NULL, 'fetched', 'stored') AS origin
    FROM content_db s FULL JOIN (
        SELECT content_id, {_LAST_FETCHED_COLUMNS}
        FROM ({DATASET_RESPONSE_DECODE})
        JOIN (SELECT DISTINCT response_no, received_at FROM service_responses) USING (response_no)
        WHERE content_id IS NOT NULL GROUP BY content_id
    ) f ON f.content_id = s.content_id
)
SELECT content_type, id, candidates, {OUTCOME_COLUMNS}, origin,
    db_content_id, db_imdb_id, db_title, db_title_fa, db_year, db_rate, db_mpaa
FROM (WITH content_db AS (FROM merged) FROM ({SCORED_SUBJECTS})) LEFT JOIN merged USING (content_id)
"""
