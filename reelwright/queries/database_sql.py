"""DuckDB SQL for the queries in :mod:`reelwright.queries.database`."""

from reelwright.queries.importing_sql import CATALOG_IMPORT, LOOKUP_SUBJECTS
from reelwright.queries.metadata_sql import (
    CONFIDENCE_COLUMNS,
    OUTCOME_COLUMNS,
    confidence_columns_sql,
    enriched_rows,
    build_summary_sql,
)
from reelwright.queries.sql_fragments import (
    IS_MOVIE_OR_SERIES,
    WHITESPACE_CHARS,
    null_if_missing_sql,
    normalize_key_sql,
    linked,
    trim_and_null_nan_sql,
    trim_sql,
)


def _numeric_text(expr: str) -> str:
    return rf"if(regexp_full_match({trim_sql(expr)}, '[+-]?[0-9]+(\.[0-9]+)?'), {trim_sql(expr)}, NULL)"


def _whole_number(expr: str) -> str:
    return f"nullif(split_part({_numeric_text(expr)}, '.', 1)::HUGEINT, 0)::VARCHAR"


DATABASE_CLEAN = f"""
SELECT content_id AS db_content_id, {_whole_number("imdb_id")} AS db_imdb_id, {_whole_number("tmdb_id")} AS db_tmdb_id,
    {trim_and_null_nan_sql(null_if_missing_sql("title"))} AS db_title, {trim_and_null_nan_sql(null_if_missing_sql("title_fa"))} AS db_title_fa,
    {trim_and_null_nan_sql(null_if_missing_sql("title_enfa"))} AS db_title_enfa, {_numeric_text("year")}::DOUBLE AS db_year,
    {null_if_missing_sql("release_data")} AS db_release_date, {null_if_missing_sql("cover")} AS db_cover, {null_if_missing_sql("backdrop")} AS db_backdrop,
    {trim_and_null_nan_sql(null_if_missing_sql("plot"))} AS db_plot, {trim_and_null_nan_sql(null_if_missing_sql("plot_fa"))} AS db_plot_fa,
    {_numeric_text("rate")}::DOUBLE AS db_rate, {_numeric_text("vote_count")}::DOUBLE AS db_vote_count,
    {null_if_missing_sql("mpaa")} AS db_mpaa, {_numeric_text("duration")}::DOUBLE AS db_duration,
    {null_if_missing_sql("series_years")} AS db_series_years, movie_status_id AS db_movie_status_id,
    movie_type_id AS db_movie_type_id, {_numeric_text("price")}::DOUBLE AS db_price,
    {null_if_missing_sql("access_type")} AS db_access_type, {null_if_missing_sql("created_at")} AS db_created_at,
    {null_if_missing_sql("updated_at")} AS db_updated_at
FROM content_db
"""


def _normalize_search_text(title: str) -> str:
    return f"if({normalize_key_sql(title)} IN ('', 'nan'), NULL, lower({title}))"


_ACTIVE_RECORDS = """
SELECT content_id, lower(title) AS stored, lower(title_fa) AS stored_fa, lower(title_en) AS stored_en
FROM content_db WHERE movie_status_id = 1
"""

DATABASE_TITLE_CANDIDATES = f"WITH active AS MATERIALIZED ({_ACTIVE_RECORDS})" + " UNION ALL ".join(
    f"""
    SELECT '{catalog_column}' AS field, search_text, content_id, search_text = {db_column} AS is_equal
    FROM (SELECT DISTINCT {_normalize_search_text(catalog_column)} AS search_text FROM provider_catalog)
    JOIN active ON contains({db_column}, search_text)"""
    for catalog_column, db_column in {
        "title": "stored_fa",
        "title_en": "stored",
    }.items()
)


def _best_matches(subjects_sql: str) -> str:
    return f"""
    WITH active AS MATERIALIZED ({_ACTIVE_RECORDS}), searches AS MATERIALIZED (
        SELECT *, {_normalize_search_text("title")} AS persian, {_normalize_search_text("titleEn")} AS english FROM ({subjects_sql})
    ), pairs AS (
        SELECT row_no, content_id,
            if(contains(stored, persian) OR contains(stored_fa, persian), 150, 0)
                + if(contains(stored_en, english), 150, 0) AS points
        FROM searches JOIN active ON contains(stored_fa, persian) OR contains(stored, english)
    )
    SELECT searches.*, coalesce(found, 0) AS candidates, candidates > 0 AS enrichment_success,
        if(found > 0, 'database_title', NULL) AS enrichment_method,
        if(found > 1, 1, 0)::DOUBLE AS enrichment_confidence,
        if(found = 1 OR most_points > 0, best_id, NULL) AS content_id, if(found > 1, most_points, NULL) AS score
    FROM searches LEFT JOIN (
        SELECT row_no, count(*) AS found, max(points) AS most_points,
            first(content_id ORDER BY points DESC, content_id) AS best_id
        FROM pairs GROUP BY row_no
    ) USING (row_no)"""


DATABASE_BEST_MATCH = f"""
SELECT row_no, candidates, {OUTCOME_COLUMNS}, content_id, score
FROM ({_best_matches(f"SELECT row_no, title, title_en AS titleEn FROM provider_catalog WHERE {IS_MOVIE_OR_SERIES}")})
"""

DATABASE_BY_IMDB_ID = f"""
SELECT c.row_no, d.content_id, c.uid, d.imdb_id, d.title, d.title_fa, d.movie_type_id
FROM provider_catalog c JOIN content_db d ON d.imdb_id = {linked("c.imdb_url")}
WHERE d.imdb_id <> '' AND d.movie_status_id = 1
"""


def _normalize_title(expr: str) -> str:
    variants = "chr(1610) || chr(1609) || chr(1603) || '۰۱۲۳۴۵۶۷۸۹' || '٠١٢٣٤٥٦٧٨٩'"
    replacements = "chr(1740) || chr(1740) || chr(1705) || '0123456789' || '0123456789'"
    strip_pattern = rf"[\x{{200C}}\x{{640}}{WHITESPACE_CHARS}]"
    return f"regexp_replace(translate(lower({expr}), {variants}, {replacements}), '{strip_pattern}', '', 'g')"


FOLDED_TITLE_MATCH = f"""
SELECT row_no, folded_title, count(*) AS matches, min(content_id) AS content_id,
    NOT bool_or(title_fa = title) AS needed_folding
FROM (SELECT row_no, title, {_normalize_title("title")} AS folded_title FROM provider_catalog WHERE {IS_MOVIE_OR_SERIES})
JOIN (
    SELECT content_id, title_fa, {_normalize_title("title_fa")} AS folded_title FROM content_db WHERE movie_status_id = 1
) USING (folded_title)
WHERE folded_title NOT IN ('', 'nan', 'null', 'none')
GROUP BY row_no, folded_title
"""

_TYPE_FITS = "db_movie_type_id = if(content_type = 'movie', 1, 2)"
SCORED_SUBJECTS = f"""
SELECT *,
    if(enrichment_success, 0.3 + 0.3 * enrichment_confidence + 0.08 * (
        (db_title IS NOT NULL)::INT + (db_year IS NOT NULL)::INT + (db_plot IS NOT NULL)::INT
        + (db_rate IS NOT NULL)::INT + (db_cover IS NOT NULL)::INT
    ), 0) AS database_quality_score,
    enrichment_success AS has_database_data, db_cover IS NOT NULL AS has_database_cover,
    db_rate IS NOT NULL AS has_database_rating, db_plot IS NOT NULL AS has_database_plot,
    {confidence_columns_sql("db_title", "db_year", "coalesce(db_movie_type_id, 0) = 0", _TYPE_FITS)}
FROM ({_best_matches(LOOKUP_SUBJECTS)}) LEFT JOIN ({DATABASE_CLEAN}) ON db_content_id = content_id
"""
_SCORES = f"""
database_quality_score, has_database_data, has_database_cover, has_database_rating, has_database_plot, {CONFIDENCE_COLUMNS}
"""

DATABASE_SCORES = f"SELECT content_type, id, content_id, enrichment_confidence, {_SCORES} FROM ({SCORED_SUBJECTS})"
DATABASE_ENRICHMENT = enriched_rows(SCORED_SUBJECTS, "db_", _SCORES)

DATABASE_EPISODE_FANOUT = f"""
SELECT r.row_no, r.id AS series_id, r.url, r.seasonNo AS season_no, r.episodeNo AS episode_no,
    count(*) OVER (PARTITION BY r.id) AS series_episodes, {OUTCOME_COLUMNS}, content_id
FROM ({CATALOG_IMPORT}) r JOIN ({_best_matches(LOOKUP_SUBJECTS)}) s ON s.id = r.id AND s.content_type = 'series'
WHERE r.type = 2
"""

DATABASE_ENRICHMENT_SUMMARY = f"""
SELECT * EXCLUDE (via_id, via_title) FROM ({build_summary_sql(SCORED_SUBJECTS, "database_quality_score")})
"""
