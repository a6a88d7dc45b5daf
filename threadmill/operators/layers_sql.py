"""DuckDB statements of the layers and their steps in ``layers``."""

from threadmill.operators.sql_common import (
    DISTINCT_RECORDS,
    comment_tokens,
    content_tokens,
    decoded_fields,
    lenient_comments,
    record_id,
    ulower,
)

_BRONZE = f"""{DISTINCT_RECORDS},
bronze AS (SELECT {record_id()} AS id,
       {decoded_fields('t')}
    FROM recs)"""

_SILVER = f"""{_BRONZE},
p AS (SELECT coalesce(list(welcome_prefix) FILTER (WHERE welcome_prefix IS NOT NULL), []) AS prefixes FROM communities),
silver AS (
    SELECT id, category, title, score, url, post_body,
           list_transform(
               list_filter(comments, lambda c: c.body IS NOT NULL
                   AND len(list_filter(prefixes, lambda q: starts_with(c.body, q))) = 0),
               lambda c: struct_pack(body := regexp_replace(c.body, 'http\\S+', '', 'g'),
                                     score := c.score, created_utc := c.created_utc)) AS comments,
           to_timestamp(floor(created_utc)) AS created
    FROM bronze CROSS JOIN p)"""

GOLD = f"""{_SILVER},
gold AS (
    SELECT id, category, title, score,
           list_transform(comments, lambda c: struct_pack(score := c.score, created_utc := c.created_utc,
                          body := {ulower('c.body')}, tokens := {comment_tokens('c.body')})) AS comments,
           {ulower('post_body')} AS cleaned_post_body,
           {content_tokens('post_body')} AS cleaned_post_body_tokens
    FROM silver)"""

BRONZE_LAYER_SQL = f"""
WITH {_BRONZE}
SELECT id, category, title, score, url, created_utc, post_body, comments FROM bronze
"""

SILVER_LAYER_SQL = f"""
WITH {_SILVER}
SELECT id, category, title, score, url, post_body, comments, created FROM silver
"""

GOLD_LAYER_SQL = f"""
WITH {GOLD}
SELECT id, category, title, score, comments, cleaned_post_body, cleaned_post_body_tokens FROM gold
"""

CONTENT_WORDS_SQL = f"""
WITH {GOLD}
SELECT id, category, title, score, array_to_string(cleaned_post_body_tokens, ' ') AS words FROM gold
"""

DROP_BOILERPLATE_COMMENTS_SQL = f"""
WITH {_BRONZE},
p AS (SELECT coalesce(list(welcome_prefix) FILTER (WHERE welcome_prefix IS NOT NULL), []) AS prefixes FROM communities)
SELECT id, list_filter(comments, lambda c: c.body IS NOT NULL
           AND len(list_filter(prefixes, lambda q: starts_with(c.body, q))) = 0) AS comments
FROM bronze CROSS JOIN p
"""

STRIP_COMMENT_LINKS_SQL = f"""
WITH {_BRONZE}
SELECT id, list_transform(comments, lambda c: struct_pack(body := regexp_replace(c.body, 'http\\S+', '', 'g'),
                          score := c.score, created_utc := c.created_utc)) AS comments
FROM bronze
"""

NORMALIZE_TIMESTAMP_SQL = f"""
WITH {_BRONZE}
SELECT id, to_timestamp(floor(created_utc)) AS created FROM bronze
"""

LOWERCASE_BODY_SQL = f"""
WITH {_BRONZE}
SELECT id, {ulower('post_body')} AS cleaned_post_body FROM bronze
"""

TOKENIZE_BODY_SQL = f"""
WITH {_BRONZE}
SELECT id, regexp_extract_all({ulower('post_body')}, '[A-Za-z0-9_]+') AS tokens FROM bronze
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH {_BRONZE}
SELECT id, {content_tokens('post_body')} AS cleaned_post_body_tokens FROM bronze
"""

LOWERCASE_COMMENTS_SQL = f"""
WITH {_SILVER}
SELECT id, list_transform(comments, lambda c: struct_pack(score := c.score, created_utc := c.created_utc,
                          body := {ulower('c.body')})) AS comments
FROM silver
"""

TOKENIZE_COMMENTS_SQL = f"""
WITH {GOLD}
SELECT id, comments FROM gold
"""

PROJECT_GOLD_SQL = GOLD_LAYER_SQL

GOLD_COMMENT_TOKENS_FLAT_SQL = f"""
WITH {GOLD},
c AS (SELECT id, generate_subscripts(comments, 1) - 1 AS comment_pos, unnest(comments) AS c FROM gold),
t AS (SELECT id, comment_pos, c.score AS comment_score,
             generate_subscripts(c.tokens, 1) - 1 AS token_pos, unnest(c.tokens) AS token FROM c)
SELECT id, CAST(comment_pos AS INTEGER) AS comment_pos, CAST(token_pos AS INTEGER) AS token_pos, token, comment_score
FROM t
"""

REFINE_ALL_LAYERS_SQL = f"""
WITH {_SILVER}
SELECT id, true AS in_bronze, true AS in_silver, true AS in_gold,
       CAST(len(b.comments) AS INTEGER) AS n_comments_bronze, CAST(len(s.comments) AS INTEGER) AS n_comments_silver
FROM bronze b JOIN silver s USING (id)
"""

RESUME_LAYERS_AFTER_RESTART_SQL = f"""
WITH {_BRONZE}
SELECT layer, id, 1 AS n_rows FROM bronze CROSS JOIN (VALUES ('bronze'), ('silver'), ('gold')) l(layer)
"""

REFINE_STORED_BRONZE_SQL = f"""
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn FROM raw_records
    ) WHERE rn = 1
),
bronze AS (
    SELECT id, batch_id, category, title, score, url, created_utc, post_body,
           CASE WHEN json_valid(comments) THEN {lenient_comments('comments', '$')} END AS comments
    FROM latest
),
p AS (SELECT coalesce(list(welcome_prefix) FILTER (WHERE welcome_prefix IS NOT NULL), []) AS prefixes FROM communities),
silver AS (
    SELECT id, batch_id, category, title, score, post_body,
           list_transform(
               list_filter(comments, lambda c: c.body IS NOT NULL
                   AND len(list_filter(prefixes, lambda q: starts_with(c.body, q))) = 0),
               lambda c: struct_pack(body := regexp_replace(c.body, 'http\\S+', '', 'g'),
                                     score := c.score, created_utc := c.created_utc)) AS comments
    FROM bronze CROSS JOIN p)
SELECT id, batch_id, category, title, score,
       list_transform(comments, lambda c: struct_pack(score := c.score, created_utc := c.created_utc,
                      body := {ulower('c.body')}, tokens := {comment_tokens('c.body')})) AS comments,
       {ulower('post_body')} AS cleaned_post_body,
       {content_tokens('post_body')} AS cleaned_post_body_tokens
FROM silver
"""
