"""DuckDB SQL for the queries in :mod:`reelwright.queries.matching`."""

from reelwright.queries.database_sql import DATABASE_ENRICHMENT
from reelwright.queries.importing_sql import (
    CATALOG_IMPORT,
    LOOKUP_SUBJECTS,
    import_rows_sql,
)
from reelwright.queries.intake_sql import landed_catalog
from reelwright.queries.metadata_sql import METADATA_ENRICHMENT
from reelwright.queries.sql_fragments import (
    ALL_CONTENT_TYPES,
    trim_sql,
    strip_leading_zeros_sql,
)


def _text_fields(prefix: str, field_names: str) -> str:
    return ", ".join(
        f"{name} := coalesce({prefix}{name}::VARCHAR, '')"
        for name in field_names.split()
    )


def _numeric_fields(prefix: str, field_names: str) -> str:
    return ", ".join(f"{name} := {prefix}{name}" for name in field_names.split())


AGGREGATE_DOCUMENTS = f"""
SELECT r.row_no,
    struct_pack(
        {_text_fields("r.", "id title")}, title_en := coalesce(r.titleEn, ''), file_name := r.fileName, {_text_fields("r.", "url")},
        imdb_id := coalesce(r.ImdbId, ''), source_id := r.sourceId, external_link := coalesce(r.externalLink, ''),
        type := r.kind, episode_no := if(r.type = 2, r.episodeNo, NULL), season_no := if(r.type = 2, r.seasonNo, NULL),
        access_type := r.accessType, price := r.price::DOUBLE, {_text_fields("r.", "quality cover backdrop plot")}
    ) AS provider,
    CASE WHEN m.enrichment_success THEN struct_pack(
        imdb_id := regexp_replace(coalesce(m.imdb_id, ''), '^tt', ''),
        {_text_fields("imdb_", "type primary_title original_title")}, {_numeric_fields("imdb_", "start_year end_year")},
        {_text_fields("imdb_", "genres")}, {_numeric_fields("imdb_", "rating votes")},
        {_text_fields("imdb_", "cover_url")}, {_numeric_fields("imdb_", "cover_width cover_height")},
        {_text_fields("imdb_", "plot directors writers stars origin_countries spoken_languages interests")},
        enrichment_method := m.enrichment_method, confidence := m.enrichment_confidence,
        data_quality_score := data_quality_score
    ) END AS imdb,
    CASE WHEN d.enrichment_success THEN struct_pack(
        {_text_fields("db_", "content_id imdb_id tmdb_id title title_fa title_enfa")}, {_numeric_fields("db_", "year")},
        {_text_fields("db_", "release_date cover backdrop plot plot_fa")}, {_numeric_fields("db_", "rate vote_count")},
        {_text_fields("db_", "mpaa")}, {_numeric_fields("db_", "duration")}, {_text_fields("db_", "series_years")},
        {_numeric_fields("db_", "movie_status_id movie_type_id price")}, {_text_fields("db_", "access_type created_at updated_at")},
        enrichment_method := d.enrichment_method, confidence := d.enrichment_confidence,
        database_quality_score := database_quality_score
    ) END AS database
FROM (SELECT *, if(type = 2, 'series', 'movie') AS kind FROM ({CATALOG_IMPORT})) r
LEFT JOIN ({METADATA_ENRICHMENT}) m ON m.provider_id = r.id AND m.content_type = r.kind
LEFT JOIN ({DATABASE_ENRICHMENT}) d ON d.provider_id = r.id AND d.content_type = r.kind
"""

CANONICAL_MATCH = f"""
SELECT row_no, provider.id AS Id,
    CASE chosen WHEN 'database' THEN repeat('0', greatest(7 - length(stored_id), 0)) || stored_id
        WHEN 'provider' THEN given_id WHEN 'imdb_api' THEN imdb.imdb_id END AS imdbId,
    chosen AS imdbIdSource, provider.title, provider.title_en AS titleEn, provider.episode_no AS episodeNo,
    provider.season_no AS seasonNo, provider.url, provider.id AS sourceId, provider.external_link AS externalLink,
    provider.type, provider.cover, provider.backdrop, provider.plot,
    'play' AS fileName, 'free' AS accessType, 0 AS price, 'auto' AS quality,
    stored_id IS NULL AND given_id IS NOT NULL AND imdb IS NULL AS unverified
FROM (
    SELECT *, nullif(nullif(provider.imdb_id, ''), 'NAN') AS given_id, nullif(database.imdb_id, '') AS stored_id,
        CASE WHEN stored_id IS NOT NULL THEN 'database' WHEN imdb.imdb_id = given_id THEN 'provider'
            WHEN imdb IS NOT NULL AND given_id IS NULL THEN 'imdb_api' END AS chosen
    FROM ({AGGREGATE_DOCUMENTS})
)
"""

BUNDLE_MATCH_RUN = f"""
SELECT row_number() OVER (ORDER BY type = 'series', row_no) AS position, * EXCLUDE (row_no) FROM ({CANONICAL_MATCH})
"""

SNAPSHOT_TO_MATCH_RUN = f"""
WITH provider_catalog AS MATERIALIZED {landed_catalog(1)}
SELECT row_no AS record_no, Id, url, type, title, imdbId, imdbIdSource, unverified FROM ({CANONICAL_MATCH})
"""

_DELIVERED_COLUMNS = "row_no, Id, url, type, title, imdbId, imdbIdSource, unverified"

RECURRING_MATCH_RUN = f"""
WITH extended AS MATERIALIZED (SELECT uri FROM import_ledger UNION SELECT url FROM ({import_rows_sql(landed_catalog(1))}))
SELECT 1 AS run_no, record_no AS row_no, * EXCLUDE (record_no) FROM ({SNAPSHOT_TO_MATCH_RUN})
UNION ALL
(WITH import_ledger AS (FROM extended) SELECT 2, {_DELIVERED_COLUMNS} FROM ({CANONICAL_MATCH}))
"""

CORRECTION_REMATCH_RUN = f"""
WITH no_corrections AS (FROM id_corrections WHERE false)
SELECT row_no, n.Id, n.url, n.type,
    CASE WHEN o.imdbId IS NOT DISTINCT FROM n.imdbId THEN 'same_id' WHEN o.imdbId IS NULL THEN 'gained'
        WHEN n.imdbId IS NULL THEN 'lost' ELSE 'replaced' END AS change,
    o.imdbId AS old_imdbId, o.imdbIdSource AS old_imdbIdSource, o.unverified AS old_unverified,
    n.imdbId, n.imdbIdSource, n.unverified
FROM (WITH id_corrections AS (FROM no_corrections) FROM ({CANONICAL_MATCH})) o JOIN ({CANONICAL_MATCH}) n USING (row_no)
WHERE (o.imdbId, o.imdbIdSource, o.unverified) IS DISTINCT FROM (n.imdbId, n.imdbIdSource, n.unverified)
"""

DOCUMENT_STATISTICS = f"""
SELECT name AS content_type, count(row_no) AS records, count(imdb) AS with_imdb, count(database) AS with_database,
    count(*) FILTER (imdb.enrichment_method = 'imdb_id') AS via_id,
    count(*) FILTER (imdb.enrichment_method = 'title_search') AS via_title,
    count(DISTINCT series_id) AS distinct_series,
    count(DISTINCT series_id) FILTER (imdb IS NOT NULL) AS series_with_imdb,
    count(DISTINCT series_id) FILTER (database IS NOT NULL) AS series_with_database
FROM {ALL_CONTENT_TYPES} LEFT JOIN (
    SELECT *, if(provider.type = 'series', nullif(provider.id, ''), NULL) AS series_id FROM ({AGGREGATE_DOCUMENTS})
) ON name IN ('all', provider.type)
GROUP BY name
"""

MATCH_SUMMARY = f"""
SELECT type, coalesce(imdbIdSource, 'none') AS source, count(*) AS records, count(DISTINCT nullif(Id, '')) AS titles,
    count(DISTINCT imdbId) AS distinct_ids, count(*) FILTER (m.unverified) AS unverified,
    count(*) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM ({CANONICAL_MATCH}) m GROUP BY type, source
"""

OUTPUT_VALIDATION_REPORT = f"""
WITH import_rows AS MATERIALIZED ({CATALOG_IMPORT}), match_rows AS MATERIALIZED ({CANONICAL_MATCH})
""" + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{rule}' AS rule, count(*) AS checked_rows,
        count(*) FILTER ({violation_condition}) AS violations, violations = 0 AS passed
    FROM {dataset}_rows"""
    for dataset, rule, violation_condition in [
        ("import", "missing_columns", "false"),
        ("import", "non_numeric_price", "price IS NULL"),
        ("import", "invalid_type", "type NOT IN (1, 2)"),
        ("import", "missing_title", "title IS NULL"),
        *[
            ("match", name, f"coalesce({name}, '') = ''")
            for name in "Id title titleEn url type imdbId".split()
        ],
    ]
)


def _normalize_imdb_id(raw_id: str) -> str:
    return strip_leading_zeros_sql(f"regexp_replace({trim_sql(raw_id)}, '^tt', '')")


ID_CONFLICT_REPORT = f"""
SELECT s.content_type, s.id, {_normalize_imdb_id("s.ImdbId")} AS provider_number, {_normalize_imdb_id("m.imdb_id")} AS metadata_number,
    {_normalize_imdb_id("d.db_imdb_id")} AS database_number,
    CASE WHEN provider_number IN (metadata_number, database_number) THEN provider_number
        WHEN metadata_number = database_number THEN metadata_number END AS majority_number,
    s.row_count
FROM ({LOOKUP_SUBJECTS}) s
LEFT JOIN ({METADATA_ENRICHMENT}) m ON m.provider_id = s.id AND m.content_type = s.content_type
LEFT JOIN ({DATABASE_ENRICHMENT}) d ON d.provider_id = s.id AND d.content_type = s.content_type
WHERE len(list_distinct([provider_number, metadata_number, database_number])) > 1
"""

ENRICHMENT_METHOD_BREAKDOWN = f"""
SELECT enrichment_method AS method, count(*) AS records
FROM (({METADATA_ENRICHMENT}) UNION ALL BY NAME ({DATABASE_ENRICHMENT}))
GROUP BY method ORDER BY records DESC, method
"""
