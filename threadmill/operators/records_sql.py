"""DuckDB statements of the stored-record operators in ``records``."""

from threadmill.operators.sql_common import lenient_comments

UPSERT_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT id, batch_id, category, title, score, url, created_utc, post_body, comments,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn
    FROM raw_records
) WHERE rn = 1
"""

BRONZE_REWRITE_DIFFS_SQL = """
WITH r AS (SELECT DISTINCT ON (id, batch_id) * FROM raw_records),
k AS (SELECT id, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS n_batches FROM r GROUP BY id)
SELECT k.id, first_batch, last_batch, n_batches, l.created_utc - f.created_utc AS created_shift,
       l.comments IS DISTINCT FROM f.comments AS comments_changed
FROM k JOIN r f ON f.id = k.id AND f.batch_id = k.first_batch
       JOIN r l ON l.id = k.id AND l.batch_id = k.last_batch
WHERE n_batches >= 2
"""

CONFORM_LAYER_SQL = """
SELECT id, category, title, score, url, created_utc, post_body, comments FROM raw_records
"""

COMMENTS_FROM_JSON_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id, batch_id) id, batch_id, comments FROM raw_records)
SELECT id, batch_id,
       CASE WHEN json_valid(comments) THEN {lenient_comments('comments', '$')} END AS comments
FROM r
"""

APPEND_TABLE_SQL = """
SELECT CAST("partition" AS BIGINT) AS batch_id, topic, "partition", "offset", value, "timestamp" FROM topic_messages
"""
