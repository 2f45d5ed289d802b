"""DuckDB SQL for the queries in :mod:`reelwright.queries.search`."""

from reelwright.queries.sql_fragments import (
    CONTENT_TYPE,
    IS_MOVIE_OR_SERIES,
    normalize_key_sql,
    content_type_sql,
    linked,
    is_present_sql,
    distinct_words_sql,
)

_INDEX_ENTRIES = f"""
SELECT *, {content_type_sql("type")} AS content_type, {normalize_key_sql("primary_title")} AS key, {distinct_words_sql("key", 3)} AS words
FROM title_index WHERE key <> ''
"""


def all_similarities_sql(titles_sql: str) -> str:
    """Build a query scoring each ``title_en`` against all entries of its ``content_type``, keeping scores above 0."""
    return f"""
    WITH asked AS MATERIALIZED (
        SELECT *, row_number() OVER () AS number, {normalize_key_sql("title_en")} AS key, {distinct_words_sql("key", 3)} AS words
        FROM (SELECT DISTINCT title_en, content_type FROM ({titles_sql})) WHERE key <> ''
    ), entries AS MATERIALIZED ({_INDEX_ENTRIES}),
    literal AS (
        SELECT a.number, e.id, if(a.key = e.key, 1, 0.8)::DOUBLE AS score
        FROM asked a JOIN entries e ON a.content_type = e.content_type
        WHERE contains(a.key, e.key) OR contains(e.key, a.key)
    ), by_words AS (
        SELECT number, id, count(*) / (a.size + e.size - count(*)) AS score
        FROM (SELECT number, content_type, len(words) AS size, unnest(words) AS word FROM asked) a
        JOIN (SELECT id, content_type, len(words) AS size, unnest(words) AS word FROM entries) e
            USING (content_type, word)
        GROUP BY number, id, a.size, e.size
    )
    SELECT a.title_en, a.content_type, a.key, e.id, e.primary_title, e.start_year,
        coalesce(literal.score, by_words.score) AS similarity
    FROM literal FULL JOIN by_words USING (number, id) JOIN asked a USING (number) JOIN entries e USING (id)"""


def ranked_matches_sql(titles_sql: str, condition: str = "> 0.7") -> str:
    """Build a query for the matches whose similarity satisfies ``condition``, with their ``rank`` per title."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY title_en, content_type ORDER BY similarity DESC, id)::INT AS rank
    FROM ({all_similarities_sql(titles_sql)}) WHERE similarity {condition}::DOUBLE"""


_TITLES = f"SELECT *, {CONTENT_TYPE} AS content_type FROM provider_catalog WHERE {is_present_sql('title_en')}"
MOVIE_OR_SERIES_TITLES = f"{_TITLES} AND {IS_MOVIE_OR_SERIES}"

TITLE_SEARCH_MATCH = f"""
SELECT title_en, content_type, id AS match_id, primary_title AS match_title, similarity
FROM (SELECT DISTINCT title_en, content_type FROM ({_TITLES}))
LEFT JOIN (SELECT * FROM ({ranked_matches_sql(_TITLES)}) WHERE rank = 1) USING (title_en, content_type)
"""

TITLE_REVIEW_CANDIDATES = f"""
SELECT title_en, content_type, rank, id AS candidate_id, primary_title AS candidate_title, start_year, similarity
FROM ({ranked_matches_sql(MOVIE_OR_SERIES_TITLES, ">= 0.6")}) WHERE rank <= 5
"""

# DuckDB measures edit distance in bytes, so each pair is first re-encoded with one ASCII character per code point.
TYPO_TITLE_MATCH = f"""
WITH unmatched AS MATERIALIZED (
    SELECT title_en, content_type, {normalize_key_sql("title_en")} AS asked FROM ({TITLE_SEARCH_MATCH})
    WHERE match_id IS NULL AND length(asked) >= 8
), near AS (
    SELECT title_en, content_type, id, primary_title,
        CASE WHEN strlen(asked || key) = length(asked || key) THEN levenshtein(asked, key) ELSE levenshtein(
            translate(asked, array_to_string(list_sort(list_distinct(split(asked || key, ''))), ''), letters),
            translate(key, array_to_string(list_sort(list_distinct(split(asked || key, ''))), ''), letters)
        ) END::INT AS distance
    FROM unmatched
    JOIN (
        SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS letters FROM ({_INDEX_ENTRIES})
    ) USING (content_type)
    WHERE abs(length(asked) - length(key)) <= 2
)
SELECT title_en, content_type, id AS match_id, primary_title AS match_title, distance,
    count(*) OVER (PARTITION BY title_en, content_type, distance) AS tied
FROM near WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY title_en, content_type ORDER BY distance, id) = 1
"""

# Movies and series with an English title and a valid IMDb URL, joined to the top search match and its features.
LABELLED_MATCHES = f"""
SELECT content_type, known_id, id AS match_id, similarity, coalesce(start_year, 0) <> 0 AS has_year, tied
FROM (
    SELECT title_en, content_type, 'tt' || {linked("imdb_url")} AS known_id FROM ({MOVIE_OR_SERIES_TITLES})
    WHERE known_id IN (SELECT id FROM title_index)
) LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY title_en, content_type, similarity) > 1 AS tied
    FROM ({ranked_matches_sql(MOVIE_OR_SERIES_TITLES)}) QUALIFY rank = 1
) USING (title_en, content_type)
"""

TITLE_MATCH_ACCURACY = f"""
SELECT content_type, CASE WHEN similarity = 1 THEN 'full' WHEN similarity < 1 THEN 'partial' ELSE 'none' END AS band,
    count(*) AS examples, count(*) FILTER (match_id = known_id) AS agreeing, agreeing / examples AS agreement
FROM ({LABELLED_MATCHES}) GROUP BY content_type, band
"""
