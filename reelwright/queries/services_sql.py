"""DuckDB SQL for the queries in :mod:`reelwright.queries.services`."""

from reelwright.queries.importing_sql import LOOKUP_SUBJECTS
from reelwright.queries.intake_sql import SEARCH_RESPONSE_MATCH, TITLE_REPLIES
from reelwright.queries.metadata_sql import (
    CURRENT_DOCUMENTS,
    METADATA_BY_ID,
    TRANSLATION_CLEANUP,
)
from reelwright.queries.sql_fragments import (
    normalize_imdb_id_sql,
    normalize_key_sql,
    content_type_sql,
    is_present_sql,
    similarity,
    trim_sql,
)
from reelwright.queries.stores_sql import METADATA_STORE_UPSERT

TRANSLATION_WORKLIST = f"""
SELECT title, content_type, count(*) AS subjects,
    'What is the Persian ' || if(content_type = 'movie', 'movie', 'TV series') || ' "' || title
        || '" called in English? Answer with the title alone, in title case, and keep any numbers, season or '
        || 'episode marks and words that are English already.' || chr(10) || 'English translation:' AS prompt
FROM ({LOOKUP_SUBJECTS}) s
ANTI JOIN ({CURRENT_DOCUMENTS}) d ON d.id = {normalize_imdb_id_sql("s.ImdbId")}
ANTI JOIN (FROM title_translations WHERE raw_translation IS NOT NULL) USING (title, content_type)
WHERE NOT {is_present_sql("titleEn")} AND {is_present_sql("title")}
GROUP BY title, content_type
"""

METADATA_REFRESH_WORKLIST = f"""
SELECT *, row_number() OVER (ORDER BY catalog_rows DESC, id) AS position, (position + 99) // 100 AS batch_no
FROM (
    SELECT clean_id AS id, if(found, 'stale', 'missing') AS reason, fetched_at, count(*) AS catalog_rows
    FROM ({METADATA_BY_ID}) LEFT JOIN (SELECT fetch_no, fetched_at FROM title_details) USING (fetch_no)
    WHERE clean_id IS NOT NULL
        AND (NOT found OR fetched_at < (SELECT max(fetched_at) FROM title_details) - INTERVAL 24 HOUR)
    GROUP BY ALL
)
"""

FETCH_AND_ENRICH_RUN = f"""
WITH fresh AS (
    FROM ({CURRENT_DOCUMENTS}) WHERE fetched_at >= (SELECT max(fetched_at) - INTERVAL 24 HOURS FROM title_details)
), typed AS (
    SELECT DISTINCT ON (id) id, type FROM (
        SELECT id, type, fetched_at, NULL AS response_no FROM ({CURRENT_DOCUMENTS})
        UNION ALL SELECT id, type, received_at, response_no FROM ({TITLE_REPLIES}) WHERE outcome = 'valid'
    ) ORDER BY fetched_at DESC, response_no DESC NULLS FIRST
), usable AS MATERIALIZED (
    SELECT id, 'cached' AS source, primary_title, start_year, rating.vote_count, type FROM fresh
    UNION ALL
    SELECT id, CASE action WHEN 'inserted' THEN 'fetched' WHEN 'updated' THEN 'refreshed' ELSE 'stale' END,
        primary_title, start_year, vote_count, type
    FROM ({METADATA_STORE_UPSERT}) JOIN typed USING (id) ANTI JOIN fresh USING (id)
), winners AS (
    SELECT DISTINCT ON (content_type, asked) content_type, {trim_sql("request")} AS asked, match_position,
        coalesce(body::JSON -> 'results', body::JSON -> 'titles') -> match_position AS hit
    FROM ({SEARCH_RESPONSE_MATCH}) JOIN service_responses USING (response_no) WHERE hits > 0 ORDER BY response_no DESC
), searches AS (
    SELECT s.content_type, s.id, d.id AS given_id,
        if(d.id IS NULL, if({is_present_sql("titleEn")}, titleEn, t.translation), NULL) AS search_title
    FROM ({LOOKUP_SUBJECTS}) s
    LEFT JOIN usable d ON d.id = {normalize_imdb_id_sql("ImdbId")}
    LEFT JOIN ({TRANSLATION_CLEANUP}) t ON t.title = s.title AND t.content_type = s.content_type
), found AS (
    SELECT s.*, coalesce(d.source, if(match_position IS NULL, NULL, 'hit')) AS record_source,
        if(d.id IS NULL, (hit ->> 'id'), d.id) AS imdb_id,
        if(d.id IS NULL, (hit ->> 'primaryTitle'), d.primary_title) AS record_title,
        if(d.id IS NULL, (hit ->> 'startYear')::INT, d.start_year) AS record_year,
        if(d.id IS NULL, (hit ->> 'type'), d.type) AS record_type,
        if(d.id IS NULL, (hit ->> '$.rating.voteCount')::BIGINT, d.vote_count) AS votes
    FROM searches s
    LEFT JOIN winners w ON w.content_type = s.content_type AND w.asked = {trim_sql("search_title")}
    LEFT JOIN usable d ON d.id = coalesce(given_id, {normalize_imdb_id_sql("(hit ->> 'id')")})
)
SELECT content_type, id, search_title, record_source IS NOT NULL AS enrichment_success,
    CASE WHEN given_id IS NOT NULL THEN 'imdb_id' WHEN enrichment_success THEN 'title_search' END AS enrichment_method,
    CASE WHEN given_id IS NOT NULL THEN 1 WHEN NOT enrichment_success THEN 0
        ELSE 0.6 * {similarity(normalize_key_sql("search_title"), normalize_key_sql("record_title"))} + if(record_year <> 0, 0.2, 0)
            + if({content_type_sql("record_type")} IS NULL, 0, 0.2) END AS enrichment_confidence,
    imdb_id, record_source, record_title AS primary_title, votes AS vote_count
FROM found
"""
