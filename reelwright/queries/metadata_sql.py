"""DuckDB SQL for the queries in :mod:`reelwright.queries.metadata`."""

from reelwright.functions.translation import RESPONSE_PREFIXES
from reelwright.queries.importing_sql import CATALOG_IMPORT, LOOKUP_SUBJECTS
from reelwright.queries.search_sql import ranked_matches_sql
from reelwright.queries.sql_fragments import (
    ALL_CONTENT_TYPES,
    IS_PARENT,
    normalize_imdb_id_sql,
    null_if_missing_sql,
    normalize_key_sql,
    content_type_sql,
    linked,
    is_present_sql,
    meets_threshold_sql,
    similarity,
    trim_and_null_nan_sql,
    trim_sql,
)
from reelwright.settings import STRATEGIES

_VALID_DOCUMENTS = "title_details WHERE id IS NOT NULL AND primary_title IS NOT NULL"
CURRENT_DOCUMENTS = f"SELECT DISTINCT ON (id) * FROM {_VALID_DOCUMENTS} ORDER BY fetched_at DESC, fetch_no DESC"

METADATA_BY_ID = f"""
SELECT row_no, raw_id, clean_id, d.id IS NOT NULL AS found, fetch_no, d.type AS imdb_type, primary_title, start_year
FROM (SELECT row_no, {linked("imdb_url")} AS raw_id, {normalize_imdb_id_sql("raw_id")} AS clean_id FROM provider_catalog)
LEFT JOIN ({CURRENT_DOCUMENTS}) d ON d.id = clean_id
WHERE raw_id IS NOT NULL
"""

SERIES_ID_FROM_EPISODE_ID = f"""
SELECT r.*, d.primary_title AS series_title, d.start_year
FROM (
    SELECT row_no, given_id,
        CASE WHEN e.id IS NULL THEN 'unknown' WHEN e.type IS DISTINCT FROM 'tvEpisode' THEN 'direct'
            WHEN e.parent_id IS NULL THEN 'orphan_episode' ELSE 'via_episode' END AS resolution,
        if(e.type = 'tvEpisode', e.parent_id, given_id) AS series_id
    FROM (SELECT row_no, {normalize_imdb_id_sql(linked("imdb_url"))} AS given_id FROM provider_catalog WHERE {IS_PARENT})
    LEFT JOIN title_index e ON e.id = given_id
    WHERE given_id IS NOT NULL
) r LEFT JOIN ({CURRENT_DOCUMENTS}) d ON d.id = {normalize_imdb_id_sql("series_id")}
"""


def _format_pairs_sql(array_col: str, name_field: str, key_field: str) -> str:
    return f"array_to_string([concat(x.{name_field}, ' (', x.{key_field}, ')') FOR x IN {array_col} IF x IS NOT NULL], '; ')"


_FLAT_COLUMNS = f"""
    {null_if_missing_sql("id")} AS imdb_id, {null_if_missing_sql("type")} AS imdb_type,
    {trim_and_null_nan_sql(null_if_missing_sql("primary_title"))} AS imdb_primary_title,
    {trim_and_null_nan_sql(null_if_missing_sql("original_title"))} AS imdb_original_title,
    start_year AS imdb_start_year, end_year AS imdb_end_year,
    {null_if_missing_sql("array_to_string(genres, ', ')")} AS imdb_genres,
    rating.aggregate_rating AS imdb_rating, rating.vote_count AS imdb_votes,
    {null_if_missing_sql("primary_image.url")} AS imdb_cover_url,
    primary_image.width AS imdb_cover_width, primary_image.height AS imdb_cover_height,
    {null_if_missing_sql("plot")} AS imdb_plot,
    {null_if_missing_sql(_format_pairs_sql("directors", "display_name", "id"))} AS imdb_directors,
    {null_if_missing_sql(_format_pairs_sql("writers", "display_name", "id"))} AS imdb_writers,
    {null_if_missing_sql(_format_pairs_sql("stars", "display_name", "id"))} AS imdb_stars,
    {null_if_missing_sql(_format_pairs_sql("origin_countries", "name", "code"))} AS imdb_origin_countries,
    {null_if_missing_sql(_format_pairs_sql("spoken_languages", "name", "code"))} AS imdb_spoken_languages,
    {null_if_missing_sql(_format_pairs_sql("interests", "name", "id"))} AS imdb_interests"""

METADATA_FLATTEN = f"SELECT fetch_no, {_FLAT_COLUMNS} FROM {_VALID_DOCUMENTS}"


def _strip_prefixes_sql(query: str) -> str:
    for prefix in RESPONSE_PREFIXES:
        stripped = trim_sql(f"substr(text, {len(prefix) + 1})")
        query = f"SELECT * REPLACE (if(starts_with(text, $${prefix}$$), {stripped}, text) AS text) FROM ({query})"
    return query


_FIRST_REPLIES = f"""
SELECT title, content_type, min(reply_no) AS reply_no, {trim_sql("arg_min(raw_translation, reply_no)")} AS text,
    count(*) AS replies
FROM title_translations WHERE raw_translation IS NOT NULL AND {is_present_sql("title")} GROUP BY title, content_type
"""
_UNQUOTED = """if(starts_with(text, '"') AND ends_with(text, '"'), text[2:-2], text)"""

TRANSLATION_CLEANUP = f"""
SELECT title, content_type, reply_no, {trim_sql(_UNQUOTED)} AS translation, replies
FROM ({_strip_prefixes_sql(_FIRST_REPLIES)})
"""


def build_lookup_sql(
    subjects_sql: str, strategy: str = "dual_branch", threshold: float = 0.7
) -> str:
    """Add metadata lookup results to a query with ``content_type``, ``title``, ``titleEn`` and ``ImdbId`` columns."""
    return f"""
    WITH current AS MATERIALIZED (SELECT id, fetch_no, primary_title, type, start_year FROM ({CURRENT_DOCUMENTS})),
    searches AS MATERIALIZED (
        SELECT s.*, d.id AS given_id,
            if(d.id IS NULL AND {strategy != "imdb_only"}, if({is_present_sql("titleEn")}, titleEn, t.translation), NULL)
                AS search_title
        FROM ({subjects_sql}) s
        LEFT JOIN current d ON d.id = {normalize_imdb_id_sql("ImdbId")} AND {strategy != "title_only"}
        LEFT JOIN ({TRANSLATION_CLEANUP}) t ON t.title = s.title AND t.content_type = s.content_type
    ), winners AS (
        {ranked_matches_sql("SELECT search_title AS title_en, content_type FROM searches", f"> {threshold}")}
    ), found AS (
        SELECT s.*, d.fetch_no, e.id AS entry_id, coalesce(d.id, e.id) AS record_id,
            {normalize_key_sql("search_title")} AS asked, {normalize_key_sql("coalesce(d.primary_title, e.primary_title)")} AS offered,
            if(d.id IS NULL, e.start_year, d.start_year) AS record_year, if(d.id IS NULL, e.type, d.type) AS record_type
        FROM searches s
        LEFT JOIN winners w ON w.title_en = search_title AND w.content_type = s.content_type AND w.rank = 1
        LEFT JOIN title_index e ON e.id = w.id
        LEFT JOIN current d ON d.id = coalesce(given_id, {normalize_imdb_id_sql("w.id")})
    )
    SELECT *, record_id IS NOT NULL AS enrichment_success,
        CASE WHEN given_id IS NOT NULL THEN 'imdb_id' WHEN entry_id IS NOT NULL THEN 'title_search' END
            AS enrichment_method,
        CASE WHEN given_id IS NOT NULL THEN 1 WHEN entry_id IS NULL THEN 0
            ELSE 0.6 * {similarity("asked", "offered")} + if(record_year <> 0, 0.2, 0)
                + if({content_type_sql("record_type")} IS NULL, 0, 0.2) END AS enrichment_confidence,
        CASE WHEN fetch_no IS NOT NULL THEN 'details' WHEN entry_id IS NOT NULL THEN 'index' END AS record_source
    FROM found"""


_LOOKUPS = build_lookup_sql(LOOKUP_SUBJECTS)
OUTCOME_COLUMNS = "enrichment_success, enrichment_method, enrichment_confidence"
CONFIDENCE_COLUMNS = "title_match_confidence, year_match_confidence, type_match_confidence, overall_confidence"
_SCORE_COLUMNS = f"data_quality_score, has_imdb_data, has_cover_image, has_rating, {CONFIDENCE_COLUMNS}"

METADATA_LOOKUP = f"""
SELECT content_type, id, search_title, {OUTCOME_COLUMNS}, record_id AS imdb_id, record_source FROM ({_LOOKUPS})
"""


def confidence_columns_sql(
    title: str, year: str, type_unknown: str, type_matches: str
) -> str:
    """Build the title, year, type and overall confidence columns for a lookup's matched record."""
    title_keys = (
        f"nullif({normalize_key_sql(expr)}, 'nan')" for expr in ("titleEn", title)
    )
    return f"""
    if(enrichment_success, {similarity(*title_keys, min_length=1)}, 0) AS title_match_confidence,
    if(enrichment_success, if(trunc({year}) BETWEEN 1900 AND 2030, 1, 0.5), 0)::DOUBLE AS year_match_confidence,
    if(enrichment_success, if({type_unknown}, 0.5, if({type_matches}, 1, 0.3)), 0)::DOUBLE AS type_match_confidence,
    0.5 * title_match_confidence + 0.3 * year_match_confidence + 0.2 * type_match_confidence AS overall_confidence"""


_TYPE_MATCHES = f"{content_type_sql('imdb_type')} = content_type"
_SCORED_LOOKUPS = f"""
SELECT l.*, COLUMNS('^imdb_'),
    if(enrichment_success, 0.3 + 0.3 * enrichment_confidence + 0.1 * (
        (imdb_primary_title IS NOT NULL)::INT + (imdb_start_year IS NOT NULL)::INT
        + (imdb_genres IS NOT NULL)::INT + (imdb_rating IS NOT NULL)::INT
    ), 0) AS data_quality_score,
    enrichment_success AS has_imdb_data, imdb_cover_url IS NOT NULL AS has_cover_image,
    imdb_rating IS NOT NULL AS has_rating,
    {confidence_columns_sql("imdb_primary_title", "imdb_start_year", "imdb_type IS NULL", _TYPE_MATCHES)}
FROM ({_LOOKUPS}) l LEFT JOIN (
    SELECT coalesce('details ' || fetch_no, 'index ' || id) AS record, {_FLAT_COLUMNS}
    FROM (FROM title_details UNION ALL BY NAME FROM title_index)
) ON record = coalesce('details ' || l.fetch_no, 'index ' || entry_id)
"""

METADATA_SCORES = f"SELECT content_type, id, {_SCORE_COLUMNS} FROM ({_SCORED_LOOKUPS})"

PASSES_QUALITY_FILTER = f"{meets_threshold_sql('enrichment_confidence', 0.7)} AND id NOT IN ('', 'NAN') AND {trim_and_null_nan_sql('title')} <> ''"


def enriched_rows(scored_sql: str, column_prefix: str, score_columns: str) -> str:
    """Build a query that applies the quality filter to scored lookups and selects the enriched output columns."""
    return f"""
    SELECT id AS provider_id, {trim_and_null_nan_sql("title")} AS provider_title_persian,
        {trim_and_null_nan_sql("titleEn")} AS provider_title_english, url AS provider_url, externalLink AS provider_external_link,
        ImdbId AS provider_imdb_id, content_type, {OUTCOME_COLUMNS}, COLUMNS('^{column_prefix}'),
        if(content_type = 'series', id, NULL) AS series_id, if(content_type = 'series', episodeNo, NULL) AS episode_no,
        if(content_type = 'series', seasonNo, NULL) AS season_no, {score_columns}
    FROM ({scored_sql}) WHERE {PASSES_QUALITY_FILTER}"""


METADATA_ENRICHMENT = enriched_rows(_SCORED_LOOKUPS, "imdb_", _SCORE_COLUMNS)

EPISODE_ENRICHMENT_FANOUT = f"""
SELECT r.row_no, r.id AS series_id, r.url, r.seasonNo AS season_no, r.episodeNo AS episode_no,
    count(*) OVER (PARTITION BY r.id) AS series_episodes, {OUTCOME_COLUMNS}, imdb_id, imdb_primary_title, imdb_rating
FROM ({CATALOG_IMPORT}) r JOIN ({_SCORED_LOOKUPS}) s ON s.id = r.id AND s.content_type = 'series'
WHERE r.type = 2
"""

_METHOD_COUNTS = """count(*) FILTER (enrichment_method = 'imdb_id') AS via_id,
    count(*) FILTER (enrichment_method = 'title_search') AS via_title"""

COMPLETE_RUN = f"""
WITH imported AS MATERIALIZED ({CATALOG_IMPORT}), lookups AS MATERIALIZED ({_LOOKUPS})
SELECT name AS content_type, 'success' AS status,
    (SELECT count(*) FROM imported WHERE name IN ('all', if(type = 1, 'movie', 'series'))) AS imported_rows,
    (SELECT count(*) FROM lookups l WHERE name IN ('all', l.content_type)) AS subjects,
    count(id) AS enriched_rows, {_METHOD_COUNTS},
    coalesce(avg(enrichment_success::INT), 0) AS success_rate, avg(enrichment_confidence) AS avg_confidence
FROM {ALL_CONTENT_TYPES} LEFT JOIN (FROM lookups WHERE {PASSES_QUALITY_FILTER}) k ON name IN ('all', k.content_type)
GROUP BY name
"""


def _filter_stages_sql(scored_sql: str) -> str:
    return f"""
    WITH scored AS MATERIALIZED ({scored_sql})
    SELECT 'looked_up' AS stage, * FROM scored UNION ALL SELECT 'kept', * FROM scored WHERE {PASSES_QUALITY_FILTER}"""


def build_summary_sql(scored_sql: str, quality_col: str) -> str:
    """Build a query summarizing scored lookups by content type and overall, before and after the quality filter."""
    return f"""
    SELECT wanted.stage, name AS content_type, count(id) AS total_records,
        count(*) FILTER (enrichment_success) AS successful, {_METHOD_COUNTS},
        coalesce(avg(enrichment_success::INT), 0) AS success_rate,
        coalesce(sum(row_count) FILTER (enrichment_success) / sum(row_count), 0) AS row_success_rate,
        avg(enrichment_confidence) AS avg_confidence, avg({quality_col}) AS avg_quality_score,
        count(*) FILTER ({meets_threshold_sql(quality_col, 0.8)}) AS high_quality,
        count(*) FILTER (NOT {meets_threshold_sql(quality_col, 0.5)}) AS low_quality
    FROM (SELECT name, unnest(['looked_up', 'kept']) AS stage FROM {ALL_CONTENT_TYPES}) wanted
    LEFT JOIN ({_filter_stages_sql(scored_sql)}) s ON s.stage = wanted.stage AND name IN ('all', s.content_type)
    GROUP BY wanted.stage, name"""


ENRICHMENT_SUMMARY = build_summary_sql(_SCORED_LOOKUPS, "data_quality_score")

ENRICHMENT_QUALITY_REPORT = f"""
SELECT stage, count(*) AS total_records, count(*) FILTER (enrichment_success) AS successful,
    total_records - successful AS failed, successful / total_records AS success_rate,
    count(imdb_id) AS with_id, count(imdb_primary_title) AS with_title, count(imdb_start_year) AS with_year,
    count(imdb_rating) AS with_rating, count(imdb_cover_url) AS with_cover,
    avg(enrichment_confidence) AS mean_confidence, median(enrichment_confidence) AS median_confidence,
    min(enrichment_confidence) AS min_confidence, max(enrichment_confidence) AS max_confidence,
    count(*) FILTER ({meets_threshold_sql("enrichment_confidence", 0.8)}) AS high_confidence,
    count(*) FILTER (NOT {meets_threshold_sql("enrichment_confidence", 0.5)}) AS low_confidence,
    NOT {meets_threshold_sql("success_rate", 0.7)} AS warn_success, NOT {meets_threshold_sql("mean_confidence", 0.6)} AS warn_confidence
FROM ({_filter_stages_sql(_SCORED_LOOKUPS)}) GROUP BY stage
"""

STRATEGY_THRESHOLD_COMPARISON = f"WITH import_subjects AS MATERIALIZED ({LOOKUP_SUBJECTS})" + " UNION ALL ".join(
    f"""
    SELECT '{strategy}' AS strategy, {threshold_pct} AS threshold_pct, count(*) AS subjects,
        count(*) FILTER (enrichment_success) AS matched,
        count(*) FILTER (enrichment_method = 'title_search') AS via_title,
        count(*) FILTER ({meets_threshold_sql("enrichment_confidence", threshold_pct / 100)}) AS kept,
        avg(enrichment_confidence) FILTER (enrichment_success) AS avg_confidence
    FROM ({build_lookup_sql("FROM import_subjects", strategy, threshold_pct / 100)})"""
    for strategy in STRATEGIES
    for threshold_pct in (60, 70, 80)
)

MATCH_REVIEW_SAMPLE = f"""
SELECT content_type, coalesce(enrichment_method, 'none') AS method,
    row_number() OVER (PARTITION BY content_type, enrichment_method ORDER BY sha256(id))::INT AS draw_no, id,
    count(*) OVER (PARTITION BY content_type, enrichment_method) AS stratum_size,
    search_title, imdb_id, enrichment_confidence
FROM ({METADATA_LOOKUP}) QUALIFY draw_no <= 50
"""

# The full set of scores from which the approximate quantiles are computed.
SUCCESSFUL_SCORES = f"""
SELECT content_type, enrichment_confidence, data_quality_score, overall_confidence
FROM ({_SCORED_LOOKUPS}) WHERE enrichment_success
"""

LOOKUP_FAILURE_REASONS = f"""
SELECT content_type, id, row_count,
    CASE WHEN {normalize_imdb_id_sql("ImdbId")} IS NOT NULL THEN 'unknown' WHEN {is_present_sql("ImdbId")} THEN 'malformed'
        ELSE 'no_id' END AS id_failure,
    CASE WHEN asked <> '' THEN 'no_match' WHEN {is_present_sql("title")} THEN 'untranslated'
        ELSE 'no_title' END AS title_failure
FROM ({_LOOKUPS}) WHERE NOT enrichment_success
"""

LOOKUP_PROCESSING_TIME = f"""
SELECT name AS content_type, count(id) AS subjects, count(spent) AS timed_subjects,
    coalesce(sum(made), 0)::BIGINT AS calls, avg(spent) AS ms_per_subject,
    sum(spent) / sum(row_count) FILTER (spent IS NOT NULL) AS ms_per_row
FROM {ALL_CONTENT_TYPES} LEFT JOIN (
    SELECT s.content_type AS kind, id, row_count, count(response_no) AS made, sum(elapsed_ms) AS spent
    FROM (SELECT *, {normalize_imdb_id_sql("ImdbId")} AS by_id, {trim_sql("titleEn")} AS by_title FROM ({LOOKUP_SUBJECTS})) s
    LEFT JOIN (SELECT DISTINCT * FROM service_responses) r
        ON service = 'title' AND request = by_id
        OR service = 'search' AND request = by_title AND r.content_type = s.content_type
    GROUP BY ALL
) ON name IN ('all', kind)
GROUP BY name
"""

_TEXT_COLUMNS = (
    "^provider_|^series_id$"
    "|^imdb_(id|type|.*_title|genres|cover_url|plot|directors|writers|stars|.*_countries|.*_languages|interests)$"
)

ENRICHED_CSV_EXPORT = f"""
WITH enriched AS MATERIALIZED ({METADATA_ENRICHMENT})
SELECT * FROM enriched WHERE false
UNION ALL BY NAME
SELECT nullif(nullif(COLUMNS('{_TEXT_COLUMNS}'), ''), 'NAN'),
    round_even(COLUMNS('confidence')::DECIMAL(18, 12), 3)::DOUBLE,
    COLUMNS(lambda name: NOT regexp_matches(name, '{_TEXT_COLUMNS}|confidence'))
FROM enriched
"""
