"""DuckDB statements of the listing-poll reports in ``polls``."""

from threadmill.operators.sql_common import LATEST_POSTS
from threadmill.operators.threads_sql import TREE

_ROWS = """rows AS (SELECT DISTINCT ON (poll_id, listing, rank) * FROM poll_snapshots)"""

CURRENT_HOT_LISTING_SQL = f"""
WITH {_ROWS},
hot AS (SELECT * FROM rows WHERE listing = 'hot'),
latest AS (SELECT community_id, arg_max(poll_id, (polled_at, poll_id)) AS poll_id FROM hot GROUP BY community_id)
SELECT hot.community_id, hot.rank, hot.poll_id, hot.post_id, hot.polled_at
FROM hot JOIN latest USING (community_id, poll_id) WHERE hot.rank <= 5
"""

POST_LISTING_HISTORY_SQL = f"""
WITH {_ROWS}
SELECT post_id, count(DISTINCT poll_id) AS n_polls,
       count(DISTINCT poll_id) FILTER (WHERE listing = 'new') AS n_new,
       count(DISTINCT poll_id) FILTER (WHERE listing = 'hot') AS n_hot,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       min(rank) FILTER (WHERE listing = 'hot') AS best_hot_rank
FROM rows GROUP BY post_id
"""

LISTING_CHURN_BETWEEN_POLLS_SQL = f"""
WITH {_ROWS},
polls AS (SELECT DISTINCT ON (poll_id) poll_id, community_id, polled_at FROM rows),
seq AS (SELECT poll_id, community_id,
               lag(poll_id) OVER (PARTITION BY community_id ORDER BY polled_at, poll_id) AS prev_poll_id FROM polls),
hot AS (SELECT DISTINCT poll_id, post_id FROM rows WHERE listing = 'hot'),
counts AS (
    SELECT s.poll_id, s.community_id, s.prev_poll_id,
           (SELECT count(*) FROM hot h WHERE h.poll_id = s.poll_id) AS n_cur,
           (SELECT count(*) FROM hot h WHERE h.poll_id = s.prev_poll_id) AS n_prev,
           (SELECT count(*) FROM hot h JOIN hot g ON h.post_id = g.post_id
             WHERE h.poll_id = s.poll_id AND g.poll_id = s.prev_poll_id) AS n_stayed
    FROM seq s)
SELECT poll_id, community_id, prev_poll_id, n_cur - n_stayed AS n_entered, n_prev - n_stayed AS n_left, n_stayed
FROM counts
"""

LISTING_MESSAGE_REJECTS_SQL = f"""
WITH RECURSIVE {TREE},
{LATEST_POSTS},
bad AS (
    SELECT flat.post_id, count(*) AS n FROM flat JOIN c1 USING (comment_id)
    WHERE c1.author IS NOT NULL AND NOT contains(lower(c1.author), 'bot')
      AND (c1.body IS NULL OR c1.score IS NULL OR c1.created_utc IS NULL)
    GROUP BY 1
),
polled AS (SELECT DISTINCT ON (poll_id, listing, "rank") * FROM poll_snapshots WHERE "rank" <= 5),
judged AS (
    SELECT poll_id, listing, "rank", polled.post_id,
           CASE WHEN title IS NULL THEN 'title' WHEN score IS NULL THEN 'score' WHEN url IS NULL THEN 'url'
                WHEN created_utc IS NULL THEN 'created_utc' WHEN selftext IS NULL THEN 'post_body'
                WHEN bad.n > 0 THEN 'comments' END AS failed_field,
           coalesce(bad.n, 0) AS n_bad_comments
    FROM polled JOIN latest USING (post_id) LEFT JOIN bad USING (post_id)
)
SELECT * FROM judged WHERE failed_field IS NOT NULL
"""
