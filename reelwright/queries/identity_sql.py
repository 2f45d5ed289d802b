"""DuckDB SQL for the queries in :mod:`reelwright.queries.identity`."""

from reelwright.queries.database_sql import DATABASE_CLEAN
from reelwright.queries.sql_fragments import (
    IS_MOVIE_OR_SERIES,
    linked,
    strip_leading_zeros_sql,
)

SERIES_ROOT_RESOLUTION = """
WITH RECURSIVE nodes AS (
    SELECT DISTINCT ON (uid) uid, serial_parent_id AS link FROM provider_catalog WHERE uid IS NOT NULL ORDER BY row_no
), descendants AS (
    SELECT uid, if(link IS NULL, 'rooted', 'dangling') AS status, coalesce(link, uid) AS root_uid,
        if(link IS NULL, 0, 1) AS depth
    FROM nodes WHERE link IS NULL OR link NOT IN (SELECT uid FROM nodes)
    UNION ALL
    SELECT n.uid, status, root_uid, depth + 1 FROM nodes n JOIN descendants d ON n.link = d.uid
)
SELECT uid, coalesce(status, 'cycle') AS status, root_uid, depth FROM nodes LEFT JOIN descendants USING (uid)
"""

_DATABASE_IDS = f"""
SELECT db_content_id, unnest(['title ' || db_imdb_id, 'tmdb ' || db_tmdb_id]) AS shared_id FROM ({DATABASE_CLEAN})
"""


def _cluster_records(ids_sql: str) -> str:
    """Build SQL labeling each ``(record, shared_id)`` row with its connected component's smallest record as ``cluster``."""
    return f"""
    WITH RECURSIVE ids AS MATERIALIZED ({ids_sql}),
    bridges AS MATERIALIZED (
        SELECT DISTINCT a.shared_id, b.shared_id AS next_id FROM ids a JOIN ids b USING (record)
    ), reached AS (
        SELECT shared_id, min(record) AS record FROM ids GROUP BY shared_id
        UNION
        SELECT next_id, record FROM reached JOIN bridges USING (shared_id)
    )
    SELECT record, shared_id, coalesce(min(smallest) OVER (PARTITION BY record), record) AS cluster
    FROM ids LEFT JOIN (SELECT shared_id, min(record) AS smallest FROM reached GROUP BY shared_id) USING (shared_id)"""


_RECORD_IDS = f"""
SELECT 'database:' || db_content_id AS record, shared_id FROM ({_DATABASE_IDS})
UNION
SELECT 'provider:' || uid, 'title ' || {strip_leading_zeros_sql(linked("imdb_url"))}
FROM (SELECT uid, imdb_url FROM provider_catalog WHERE {IS_MOVIE_OR_SERIES} UNION SELECT uid, correct_imdb FROM id_corrections)
WHERE uid IN (SELECT uid FROM provider_catalog WHERE {IS_MOVIE_OR_SERIES})
"""

TITLE_IDENTITY_CLUSTERS = f"""
SELECT DISTINCT record, cluster, count(DISTINCT record) OVER same_cluster AS members,
    count(DISTINCT if(shared_id LIKE 'title%', shared_id, NULL)) OVER same_cluster AS title_numbers
FROM ({_cluster_records(_RECORD_IDS)}) WINDOW same_cluster AS (PARTITION BY cluster)
"""

_BEST_VALUES = ", ".join(
    f"""first(
        db_{name} ORDER BY db_movie_status_id IS DISTINCT FROM 1, db_updated_at DESC NULLS LAST, db_content_id
    ) FILTER (db_{name} IS NOT NULL) AS {name}"""
    for name in ("imdb_id", "title", "title_fa", "year", "rate")
)

CONTENT_DB_GOLDEN_RECORDS = f"""
SELECT cluster AS golden_id, count(*) AS members, count(DISTINCT db_imdb_id) AS imdb_ids, {_BEST_VALUES}
FROM ({DATABASE_CLEAN}) JOIN (
    SELECT DISTINCT record, cluster
    FROM ({_cluster_records(f"SELECT db_content_id AS record, shared_id FROM ({_DATABASE_IDS})")})
) ON record = db_content_id
GROUP BY cluster
"""
