"""DuckDB statements of the topic-record operators in ``messages``."""

from threadmill.operators.sql_common import (
    DISTINCT_RECORDS,
    decoded_fields,
    failed_field,
    is_json_object,
    record_id,
    strict_int_value,
)

DECODE_MESSAGES_SQL = f"""
WITH r AS (SELECT *, decode(value) AS t FROM topic_messages)
SELECT "partition", "offset",
       {decoded_fields('t')}
FROM r
"""

ASSIGN_ROW_ID_SQL = f"""
WITH {DISTINCT_RECORDS}
SELECT topic, "partition", "offset", {record_id()} AS id FROM recs
"""

VALIDATE_MESSAGES_SQL = f"""
WITH {DISTINCT_RECORDS},
v AS (SELECT "partition", "offset", t, {failed_field('t')} AS failed FROM recs)
SELECT "partition", "offset", failed IS NULL AS valid,
       CASE WHEN failed IS NULL THEN CAST({strict_int_value('t', '$.score')} AS INTEGER) END AS score,
       CASE WHEN failed IS NULL THEN CAST(len(json_extract(t, '$.comments[*]')) AS INTEGER) END AS n_comments
FROM v
"""

MALFORMED_MESSAGE_ROWS_SQL = f"""
WITH {DISTINCT_RECORDS}
SELECT "partition", "offset", {record_id()} AS id, t AS value_text FROM recs WHERE NOT {is_json_object('t')}
"""

MESSAGE_REJECT_REPORT_SQL = f"""
WITH {DISTINCT_RECORDS},
v AS (SELECT "partition", {failed_field('t')} AS failed_field FROM recs)
SELECT "partition", failed_field, count(*) AS n FROM v WHERE failed_field IS NOT NULL GROUP BY ALL
"""

REPEATED_OBSERVATIONS_SQL = f"""
WITH {DISTINCT_RECORDS},
d AS (SELECT "timestamp", {decoded_fields('t')} FROM recs)
SELECT url, created_utc, count(*) AS n_records,
       count(*) FILTER (WHERE category = 'new') AS n_new, count(*) FILTER (WHERE category = 'hot') AS n_hot,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, min(score) AS min_score, max(score) AS max_score
FROM d WHERE url IS NOT NULL AND created_utc IS NOT NULL GROUP BY url, created_utc
"""

# Stream results equal their batch counterparts.
STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp" FROM topic_messages
"""

READ_MESSAGE_STREAM_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" FROM topic_messages
"""

STREAM_QUARANTINE_REJECTS_SQL = f"""
WITH {DISTINCT_RECORDS}
SELECT "partition", "offset", {record_id()} AS id, t AS value_text FROM recs WHERE ({failed_field('t')}) IS NOT NULL
"""

STREAM_LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM r)
SELECT "partition", "offset", "timestamp", epoch(high) - epoch("timestamp") AS lateness_seconds
FROM h WHERE "timestamp" < high - INTERVAL 1 HOUR
"""

STREAM_MESSAGE_COUNTS_WINDOWED_SQL = f"""
WITH {DISTINCT_RECORDS},
v AS (SELECT "timestamp", t, ({failed_field('t')}) IS NULL AS valid FROM recs),
w AS (SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start, valid,
             CASE WHEN valid THEN len(json_extract(t, '$.comments[*]')) END AS n FROM v)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_records,
       count(*) FILTER (WHERE valid) AS n_valid, coalesce(sum(n), 0) AS n_comments
FROM w GROUP BY window_start
"""
