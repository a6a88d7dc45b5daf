"""DuckDB statements of the per-community reports in ``community``."""

from threadmill.operators.sql_common import COMMUNITY_COMMENTS, LATEST_POSTS, utc_day, utc_month

COMMUNITY_ACTIVITY_DAILY_SQL = f"""
WITH {COMMUNITY_COMMENTS},
p AS (SELECT community_id, {utc_day('created_utc')} AS day, count(*) AS n_posts, avg(score) AS avg_post_score
      FROM latest GROUP BY ALL),
c AS (SELECT community_id, {utc_day('created_utc')} AS day, count(*) AS n_comments,
             count(DISTINCT author) AS n_commenters FROM cc GROUP BY ALL)
SELECT community_id, day, coalesce(n_posts, 0) AS n_posts, coalesce(n_comments, 0) AS n_comments,
       coalesce(n_commenters, 0) AS n_commenters, avg_post_score
FROM p FULL JOIN c USING (community_id, day)
WHERE day IS NOT NULL
"""

BOT_COMMENT_SHARE_SQL = f"""
WITH {COMMUNITY_COMMENTS},
k AS (SELECT community_id, count(*) AS n_comments,
             count(*) FILTER (WHERE author IS NULL) AS n_authorless,
             count(*) FILTER (WHERE contains(lower(author), 'bot')) AS n_bot
      FROM cc GROUP BY community_id)
SELECT community_id, n_comments, n_authorless, n_bot, n_bot / n_comments AS bot_share,
       (n_bot + n_authorless) / n_comments AS removed_share
FROM k
"""

BOILERPLATE_COMMENT_SHARE_SQL = f"""
WITH {COMMUNITY_COMMENTS},
w AS (SELECT community_id, welcome_prefix FROM communities WHERE welcome_prefix IS NOT NULL),
k AS (SELECT cc.community_id,
             count(*) AS n_comments,
             count(*) FILTER (WHERE starts_with(body, welcome_prefix)) AS n_exact,
             count(*) FILTER (WHERE NOT starts_with(body, welcome_prefix)
                 AND starts_with(regexp_replace(lower(body), '^\\s+', ''),
                                 lower(regexp_replace(welcome_prefix, '^\\n', '')))) AS n_variant
      FROM cc JOIN w USING (community_id) WHERE body IS NOT NULL GROUP BY cc.community_id)
SELECT w.community_id, coalesce(n_comments, 0) AS n_comments, coalesce(n_exact, 0) AS n_exact,
       coalesce(n_variant, 0) AS n_variant
FROM w LEFT JOIN k USING (community_id)
"""

DELETED_CONTENT_RATE_SQL = f"""
WITH {COMMUNITY_COMMENTS},
k AS (SELECT community_id, {utc_month('created_utc')} AS month, count(*) AS n_comments,
             count(*) FILTER (WHERE author IS NULL) AS n_no_author,
             count(*) FILTER (WHERE body = '[deleted]') AS n_deleted,
             count(*) FILTER (WHERE body = '[removed]') AS n_removed
      FROM cc GROUP BY ALL)
SELECT *, (n_deleted + n_removed) / n_comments AS deleted_share FROM k
"""

TOP_POSTS_PER_COMMUNITY_DAY_SQL = f"""
WITH {LATEST_POSTS},
r AS (SELECT community_id, {utc_day('created_utc')} AS day, post_id, score, title,
             row_number() OVER (PARTITION BY community_id, {utc_day('created_utc')}
                                ORDER BY score DESC, post_id) AS rank
      FROM latest)
SELECT community_id, day, CAST(rank AS INTEGER) AS rank, post_id, score, title FROM r WHERE rank <= 3
"""

HOURLY_POSTING_PROFILE_SQL = f"""
WITH {LATEST_POSTS},
k AS (SELECT community_id, CAST(isodow({utc_day('created_utc')}) AS INTEGER) AS dow,
             CAST(floor(created_utc / 3600) % 24 AS INTEGER) AS hour, count(*) AS n_posts
      FROM latest GROUP BY ALL)
SELECT community_id, dow, hour, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY community_id) AS share FROM k
"""

COMMENT_SCORE_HISTOGRAM_SQL = f"""
WITH {COMMUNITY_COMMENTS}
SELECT community_id,
       CASE WHEN score < 0 THEN 'negative' WHEN score = 0 THEN '0' WHEN score = 1 THEN '1'
            WHEN score < 10 THEN '2-9' WHEN score < 100 THEN '10-99' ELSE '100+' END AS bucket,
       count(*) AS n
FROM cc WHERE score IS NOT NULL GROUP BY ALL
"""

REPLY_LATENCY_QUANTILES_SQL = f"""
WITH {LATEST_POSTS},
first AS (SELECT post_id, min(created_utc) AS first_at FROM post_comments
          WHERE NOT is_stub AND created_utc IS NOT NULL GROUP BY post_id),
lat AS (SELECT community_id, first_at - created_utc AS lat FROM latest JOIN first USING (post_id))
SELECT community_id, count(*) AS n_posts, quantile_disc(lat, 0.5) AS p50, quantile_disc(lat, 0.9) AS p90,
       quantile_disc(lat, 0.99) AS p99
FROM lat GROUP BY community_id
"""

APPROX_DISTINCT_AUTHORS_SQL = f"""
WITH {COMMUNITY_COMMENTS}
SELECT community_id, {utc_month('created_utc')} AS month, count(*) AS n_comments,
       count(DISTINCT author) AS approx_authors
FROM cc WHERE author IS NOT NULL GROUP BY ALL
"""

REPORTED_VS_LANDED_COMMENTS_SQL = f"""
WITH {LATEST_POSTS},
c AS (SELECT post_id, count(DISTINCT comment_id) FILTER (WHERE NOT is_stub) AS landed,
             count(DISTINCT comment_id) FILTER (WHERE is_stub) AS stubs
      FROM post_comments GROUP BY post_id)
SELECT post_id, num_comments AS reported, coalesce(landed, 0) AS landed, coalesce(stubs, 0) AS stubs,
       num_comments - coalesce(landed, 0) AS gap
FROM latest LEFT JOIN c USING (post_id)
"""

LINK_HOSTS_IN_COMMENTS_SQL = f"""
WITH {COMMUNITY_COMMENTS},
links AS (SELECT community_id, comment_id,
                 unnest(regexp_extract_all(lower(body), '(^|[\\s(\\[])(https?://\\S*)', 2)) AS link
          FROM cc WHERE body IS NOT NULL),
hosts AS (SELECT community_id, comment_id, regexp_extract(link, '^https?://([^/?#)\\]]*)', 1) AS host FROM links)
SELECT community_id, host, count(*) AS n_links, count(DISTINCT comment_id) AS n_comments
FROM hosts WHERE host <> '' GROUP BY ALL
"""

STREAM_COMMENT_COUNTS_WINDOWED_SQL = f"""
WITH {COMMUNITY_COMMENTS},
w AS (SELECT community_id, to_timestamp(floor(created_utc / 3600) * 3600) AS window_start FROM cc
      WHERE created_utc IS NOT NULL)
SELECT community_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_comments
FROM w GROUP BY community_id, window_start
"""
