"""DuckDB statements of the word statistics in ``tokens``."""

from threadmill.operators.sql_common import DISTINCT_COMMENTS, LATEST_POSTS, comment_tokens, content_tokens, utc_week

_POST_TOKENS = f"""{LATEST_POSTS},
pt AS (SELECT post_id, community_id, created_utc, unnest({content_tokens('selftext')}) AS token FROM latest),
tdc AS (SELECT post_id, community_id, created_utc, token, count(*) AS tf FROM pt GROUP BY ALL)"""

TOKEN_FREQUENCIES_BY_COMMUNITY_SQL = f"""
WITH {_POST_TOKENS}
SELECT community_id, token, sum(tf) AS n_occurrences, count(*) AS n_posts FROM tdc GROUP BY ALL
"""

TERM_DOCUMENT_COUNTS_SQL = f"""
WITH {_POST_TOKENS}
SELECT post_id, token, tf FROM tdc
"""

TFIDF_POST_TERMS_SQL = f"""
WITH {_POST_TOKENS},
n AS (SELECT count(DISTINCT post_id) AS n FROM posts),
df AS (SELECT token, count(*) AS df FROM tdc GROUP BY token)
SELECT post_id, token, tf, df, ln((n + 1) / (df + 1)) AS idf, tf * ln((n + 1) / (df + 1)) AS tfidf
FROM tdc JOIN df USING (token) CROSS JOIN n
"""

TOPIC_MODEL_VOCABULARY_SQL = f"""
WITH {_POST_TOKENS},
s AS (SELECT token, count(*) AS df, sum(tf) AS n_occurrences FROM tdc GROUP BY token HAVING count(*) >= 5)
SELECT token, CAST(row_number() OVER (ORDER BY df DESC, n_occurrences DESC, token) - 1 AS INTEGER) AS term_index,
       df, n_occurrences
FROM s
"""

TOP_TOKENS_PER_COMMUNITY_WEEK_SQL = f"""
WITH {_POST_TOKENS},
w AS (SELECT community_id, {utc_week('created_utc')} AS week_start, token, count(*) AS n, sum(tf) AS occ
      FROM tdc GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY community_id, week_start ORDER BY n DESC, occ DESC, token) AS rank FROM w)
SELECT community_id, week_start, CAST(rank AS INTEGER) AS rank, token, n FROM r WHERE rank <= 10
"""

_COMMENT_TOKENS = f"""{DISTINCT_COMMENTS},
p AS (SELECT coalesce(list(welcome_prefix) FILTER (WHERE welcome_prefix IS NOT NULL), []) AS prefixes FROM communities),
kept AS (SELECT comment_id, post_id, body FROM c1 CROSS JOIN p
         WHERE NOT is_stub AND author IS NOT NULL AND NOT contains(lower(author), 'bot')
           AND len(list_filter(prefixes, lambda q: starts_with(body, q))) = 0),
ct AS (SELECT comment_id, post_id, unnest({comment_tokens('body')}) AS token FROM kept)"""

COMMENT_TOKEN_FREQUENCIES_SQL = f"""
WITH {_COMMENT_TOKENS}
SELECT token, count(*) AS n_occurrences, count(DISTINCT comment_id) AS n_comments, count(DISTINCT post_id) AS n_posts
FROM ct GROUP BY token
"""

APPROX_TOP_TOKENS_SQL = f"""
WITH {_COMMENT_TOKENS}
SELECT token, count(*) AS est_count FROM ct GROUP BY token ORDER BY est_count DESC, token LIMIT 100
"""

UNICODE_TOKEN_FREQUENCIES_SQL = f"""
WITH {LATEST_POSTS},
pt AS (SELECT post_id, unnest({content_tokens('selftext', '[\\p{L}\\p{M}\\p{Nd}_]+')}) AS token FROM latest)
SELECT token, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts FROM pt GROUP BY token
"""
