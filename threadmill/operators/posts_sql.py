"""DuckDB statements of the post and listing operators in ``posts``."""

from threadmill.operators.sql_common import LATEST_POSTS

LATEST_POST_VERSIONS_SQL = f"""
WITH {LATEST_POSTS},
k AS (SELECT post_id, count(DISTINCT retrieved_at) AS n_retrievals, min(retrieved_at) AS first_retrieved_at
      FROM posts GROUP BY post_id)
SELECT post_id, retrieved_at, score, num_comments, selftext, edited_utc, n_retrievals, first_retrieved_at
FROM latest JOIN k USING (post_id)
"""

SCAN_POSTS_SQL = """
SELECT p.post_id, c.name AS community_name, p.title, p.selftext, p.url, p.score, p.created_utc, p.retrieved_at
FROM posts p JOIN communities c USING (community_id)
WHERE c.lang = 'en'
"""

_LISTINGS = f"""{LATEST_POSTS},
known AS (SELECT * FROM latest WHERE community_id IN (SELECT community_id FROM communities)),
new AS (SELECT community_id, CAST(row_number() OVER (PARTITION BY community_id ORDER BY created_utc DESC, post_id) AS INTEGER) AS rank,
               post_id, 'new' AS category, created_utc, score FROM known),
hot AS (SELECT community_id, CAST(row_number() OVER (PARTITION BY community_id ORDER BY score DESC, post_id) AS INTEGER) AS rank,
               post_id, 'hot' AS category, created_utc, score FROM known)"""

LISTING_NEW_SQL = f"""
WITH {_LISTINGS}
SELECT community_id, rank, post_id, category, created_utc FROM new WHERE rank <= 5
"""

LISTING_HOT_SQL = f"""
WITH {_LISTINGS}
SELECT community_id, rank, post_id, category, score FROM hot WHERE rank <= 5
"""

LISTING_UNION_SQL = f"""
WITH {_LISTINGS},
u AS (SELECT community_id, category, rank, post_id, 0 AS part FROM new WHERE rank <= 5
      UNION ALL
      SELECT community_id, category, rank, post_id, 1 AS part FROM hot WHERE rank <= 5)
SELECT community_id, CAST(row_number() OVER (PARTITION BY community_id ORDER BY part, rank) AS INTEGER) AS seq,
       category, rank, post_id
FROM u
"""

PROJECT_POSTS_SQL = f"""
WITH {LATEST_POSTS}
SELECT post_id, 'new' AS category, title, score, url, created_utc, selftext AS post_body FROM latest
"""
