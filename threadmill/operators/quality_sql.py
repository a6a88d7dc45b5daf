"""DuckDB statement of the daily figures in ``quality``."""

from threadmill.operators.layers_sql import GOLD
from threadmill.operators.sql_common import failed_field, record_id

LAYER_QUALITY_DAILY_SQL = f"""
WITH {GOLD},
r AS (SELECT {record_id()} AS id, CAST("timestamp" AS DATE) AS day, ({failed_field('t')}) IS NOT NULL AS rejected FROM recs),
f AS (
    SELECT r.day, r.rejected, coalesce(len(bronze.comments), 0) AS nb, coalesce(len(silver.comments), 0) AS ns,
           coalesce(len(gold.cleaned_post_body_tokens), 0) AS np,
           coalesce(list_sum(list_transform(gold.comments, lambda c: coalesce(len(c.tokens), 0))), 0) AS nc
    FROM r JOIN bronze USING (id) JOIN silver USING (id) JOIN gold USING (id)
),
d AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n FROM topic_messages GROUP BY 1),
k AS (
    SELECT day, count(*) AS n_records, count(*) FILTER (WHERE rejected) AS n_rejected, sum(nb) AS nb, sum(ns) AS ns,
           sum(np) AS np, sum(nc) AS nc, count(*) FILTER (WHERE np + nc = 0) AS n_without_words
    FROM f GROUP BY day
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day, coalesce(n_records, 0) AS n_records, coalesce(n - n_records, 0) AS n_redelivered,
       coalesce(n_rejected, 0) AS n_rejected, CAST(coalesce(nb, 0) AS BIGINT) AS n_comments_bronze,
       CAST(coalesce(ns, 0) AS BIGINT) AS n_comments_silver, CAST(coalesce(np, 0) AS BIGINT) AS n_post_tokens,
       CAST(coalesce(nc, 0) AS BIGINT) AS n_comment_tokens, coalesce(n_without_words, 0) AS n_without_words
FROM days LEFT JOIN d USING (day) LEFT JOIN k USING (day)
"""
