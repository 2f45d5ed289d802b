"""DuckDB SQL for the queries in :mod:`reelwright.queries.intake`."""

from reelwright.queries.sql_fragments import (
    LISTING_COLUMNS,
    normalize_key_sql,
    content_type_sql,
    similarity,
)

_COLUMN_NAMES = LISTING_COLUMNS.split(", ")
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'

EXPORTS = """
SELECT *, row_number() OVER (ORDER BY modified_at, file_name) AS export_no,
    row_number() OVER (ORDER BY modified_at DESC, file_name DESC) AS age
FROM (SELECT DISTINCT file_name, modified_at FROM catalog_drops WHERE ends_with(lower(file_name), '.csv'))
"""

_CSV_RECORDS = rf"""
SELECT *, starts_with(csv_text, 'uid,') AS is_header,
    NOT is_header AND regexp_full_match(csv_text || ',', '(?:{_CSV_FIELD_PATTERN},){{14}}')
        AND regexp_full_match(coalesce(fields[7], '0'), '[0-9]{{1,9}}(\.0)?')
        AND regexp_full_match(coalesce(fields[8], '0'), '[0-9]{{1,9}}(\.0)?') AS is_good
FROM (
    SELECT *, list_transform(
        regexp_extract_all(csv_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda f: nullif(nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''), 'NAN')
    ) AS fields
    FROM catalog_drops
)"""

_TYPED_FIELDS = ", ".join(
    (
        f"try_cast(fields[{position}] AS INT) AS {column}"
        if position in (7, 8)
        else f"fields[{position}] AS {column}"
    )
    for position, column in enumerate(_COLUMN_NAMES, 1)
)

LANDED_LISTINGS = f"""
SELECT record_no, file_name, export_no, age, {_TYPED_FIELDS}
FROM ({_CSV_RECORDS}) JOIN ({EXPORTS}) USING (file_name, modified_at) WHERE is_good
"""

FIRST_LANDED_LISTINGS = f"""
SELECT DISTINCT ON (uid, export_no) * FROM ({LANDED_LISTINGS}) WHERE uid IS NOT NULL ORDER BY record_no
"""


def landed_catalog(recency_rank: int) -> str:
    """Build a subquery with the catalog schema for the export at ``recency_rank`` (1 = latest, 2 = previous)."""
    return f"(SELECT record_no AS row_no, {LISTING_COLUMNS} FROM ({LANDED_LISTINGS}) WHERE age = {recency_rank})"


LATEST_SNAPSHOT_SCAN = (
    f"SELECT * EXCLUDE (export_no, age) FROM ({LANDED_LISTINGS}) WHERE age = 1"
)

LANDED_FILE_AUDIT = f"""
SELECT file_name, modified_at, age IS NOT NULL AS is_csv, age IS NOT DISTINCT FROM 1 AS is_latest,
    count(*) AS records, count(*) FILTER (is_header) AS headers, count(*) FILTER (is_good) AS good,
    count(*) FILTER (NOT is_header AND NOT is_good) AS bad, count(*) FILTER (is_good AND uid IS NULL) AS null_uids,
    count(DISTINCT uid) FILTER (is_good) AS distinct_uids,
    count(DISTINCT uid) FILTER (is_good AND copies > 1) AS repeated_uids
FROM (
    SELECT *, fields[1] AS uid, count(*) OVER (PARTITION BY file_name, modified_at, is_good, fields[1]) AS copies
    FROM ({_CSV_RECORDS})
) LEFT JOIN ({EXPORTS}) USING (file_name, modified_at)
GROUP BY file_name, modified_at, age
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in _COLUMN_NAMES
)

SNAPSHOT_DIFF = f"""
WITH listings AS MATERIALIZED ({FIRST_LANDED_LISTINGS})
SELECT coalesce(o.uid, n.uid) AS uid,
    CASE WHEN o.uid IS NULL THEN 'added' WHEN n.uid IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(o.uid = n.uid, concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    o.record_no AS old_record_no, n.record_no AS new_record_no
FROM (SELECT * FROM listings WHERE age = 2) o FULL JOIN (SELECT * FROM listings WHERE age = 1) n ON o.uid = n.uid
WHERE concat_ws(',', {_CHANGED_COLUMNS}) <> ''
"""

LEDGER_BACKUP_FALLBACK = """
SELECT uri, count(*) AS entries, min(imported_at) AS first_imported_at, max(imported_at) AS last_imported_at,
    'backup' AS origin
FROM import_ledger GROUP BY uri
"""


def _service_calls_sql(service: str) -> str:
    """Build SQL for a service's deduplicated calls; ``reply`` holds the body of 2xx JSON object responses, else NULL."""
    return f"""
    SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body)
        THEN if(json_type(body) = 'OBJECT', body, NULL) END::JSON AS reply
    FROM (SELECT DISTINCT * FROM service_responses WHERE service = '{service}')"""


def _parse_object_array(
    array_key: str, first_field: str, first_json_key: str, second_field: str
) -> str:
    struct_expr = f"{{{first_field}: item ->> '{first_json_key}', {second_field}: item ->> '{second_field}'}}"
    return f"list_transform((doc -> '{array_key}')::JSON[], lambda item: if(json_type(item) = 'OBJECT', {struct_expr}, NULL))"


TITLE_REPLIES = f"""
SELECT response_no, request, received_at,
    CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error' WHEN reply IS NULL THEN 'unreadable'
        WHEN doc IS NULL THEN 'invalid' ELSE 'valid' END AS outcome,
    doc ->> 'id' AS id, doc ->> 'type' AS type,
    doc ->> 'primaryTitle' AS primary_title, doc ->> 'originalTitle' AS original_title,
    (doc ->> 'startYear')::INT AS start_year, (doc ->> 'endYear')::INT AS end_year,
    CASE WHEN json_type(doc -> 'rating') = 'OBJECT' THEN {{
        aggregate_rating: (doc ->> '$.rating.aggregateRating')::DOUBLE,
        vote_count: (doc ->> '$.rating.voteCount')::BIGINT
    }} END AS rating,
    CASE WHEN json_type(doc -> 'primaryImage') = 'OBJECT' THEN {{
        url: doc ->> '$.primaryImage.url',
        width: (doc ->> '$.primaryImage.width')::INT,
        height: (doc ->> '$.primaryImage.height')::INT
    }} END AS primary_image,
    (doc -> 'genres')::VARCHAR[] AS genres, doc ->> 'plot' AS plot,
    {_parse_object_array("directors", "display_name", "displayName", "id")} AS directors,
    {_parse_object_array("writers", "display_name", "displayName", "id")} AS writers,
    {_parse_object_array("stars", "display_name", "displayName", "id")} AS stars,
    {_parse_object_array("originCountries", "name", "name", "code")} AS origin_countries,
    {_parse_object_array("spokenLanguages", "name", "name", "code")} AS spoken_languages,
    {_parse_object_array("interests", "name", "name", "id")} AS interests
FROM (
    SELECT *, if((reply ->> 'id') IS NULL OR (reply ->> 'primaryTitle') IS NULL, NULL, reply) AS doc
    FROM ({_service_calls_sql("title")})
)
"""

TITLE_RESPONSE_PARSE = f"SELECT * EXCLUDE (received_at) FROM ({TITLE_REPLIES})"

_TYPED_CELLS = ", ".join(
    f"cells[len(names) + 1 - list_position(list_reverse(names), '{column}')]::{dtype} AS {column}"
    for column, dtype in {
        "content_id": "BIGINT",
        "imdb_id": "VARCHAR",
        "title": "VARCHAR",
        "title_fa": "VARCHAR",
        "year": "INT",
        "rate": "DOUBLE",
        "movie_status_id": "INT",
        "mpaa": "VARCHAR",
    }.items()
)

DATASET_RESPONSE_DECODE = f"""
WITH replies AS (
    SELECT response_no, (reply -> '$.data.rows')::VARCHAR[][] AS value_lists,
        list_transform(
            coalesce((reply -> '$.data.cols')::JSON[], []), lambda col, j: coalesce(col ->> 'name', 'col_' || (j - 1))
        ) AS names
    FROM ({_service_calls_sql("dataset")})
)
SELECT response_no, row_index, coalesce(array_to_string(names, ','), '') AS column_names, {_TYPED_CELLS}
FROM (SELECT *, unnest(value_lists) AS cells, generate_subscripts(value_lists, 1)::INT - 1 AS row_index FROM replies)
"""

DATASET_SCHEMA_DRIFT = f"""
WITH replies AS (
    SELECT response_no, (reply -> '$.data.rows')::JSON[] AS value_lists, (reply -> '$.data.cols')::JSON[] AS cols
    FROM ({_service_calls_sql("dataset")})
), described AS (
    SELECT response_no, place, coalesce(col ->> 'name', 'col_' || place) AS column_name, (col ->> 'name') AS given,
        CASE WHEN given IN ('content_id', 'movie_status_id') THEN 'number'
            WHEN given IN ('imdb_id', 'title', 'title_fa', 'year', 'rate') THEN 'string' END AS declared
    FROM (SELECT response_no, unnest(cols) AS col, generate_subscripts(cols, 1) - 1 AS place FROM replies)
    QUALIFY place = max(place) OVER (PARTITION BY response_no, column_name)
), cells AS (
    SELECT *, coalesce(value_list -> place::INT, 'null') AS cell,
        CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(cell)), 'varchar', 'string') END AS kind
    FROM (SELECT *, unnest(value_lists) AS value_list, generate_subscripts(value_lists, 1) AS number FROM replies)
    JOIN described USING (response_no)
)
SELECT response_no, number::INT - 1 AS row_index, column_name,
    CASE WHEN given IS NULL THEN 'unnamed' WHEN declared IS NULL THEN 'new'
        WHEN kind NOT IN ('null', declared) THEN 'retyped' ELSE 'declared' END AS status,
    kind AS json_type, if(kind = 'string', cell ->> '$', NULL) AS text_value,
    if(kind = 'number', cell::VARCHAR, NULL)::DOUBLE AS number_value, cell::VARCHAR AS json_value
FROM cells
"""

SEARCH_RESPONSE_MATCH = f"""
WITH replies AS (
    SELECT *, coalesce(
        if(list_contains(json_keys(reply), 'results'), (reply -> 'results'), (reply -> 'titles'))::JSON[], []
    ) AS listed
    FROM ({_service_calls_sql("search")})
), hits AS (
    SELECT *, {normalize_key_sql("request")} AS asked, {normalize_key_sql("hit ->> 'primaryTitle'")} AS offered
    FROM (SELECT *, unnest(listed) AS hit, generate_subscripts(listed, 1)::INT - 1 AS place FROM replies)
    WHERE {content_type_sql("(hit ->> 'type')")} = if(content_type = 'movie', 'movie', 'series')
), winners AS (
    SELECT DISTINCT ON (response_no) response_no, hit ->> 'id' AS match_id, place AS match_position,
        {similarity("asked", "offered")} AS similarity
    FROM hits WHERE similarity > 0.7::DOUBLE ORDER BY similarity DESC, place
)
SELECT response_no, len(listed)::INT AS hits,
    (SELECT count(*)::INT FROM hits h WHERE h.response_no = r.response_no) AS candidates,
    match_id, match_position, similarity
FROM replies r LEFT JOIN winners USING (response_no)
"""
