"""DuckDB statement of the archive of texts in ``archive``."""

from threadmill.operators.sql_common import LATEST_POSTS, comment_tokens, content_tokens, ulower
from threadmill.operators.threads_sql import TREE

REFINE_ARCHIVE_SQL = f"""
WITH RECURSIVE {TREE},
{LATEST_POSTS},
kept AS (
    SELECT c1.*, latest.community_id, regexp_replace(body, 'http\\S+', '', 'g') AS clean
    FROM c1 JOIN flat USING (comment_id) JOIN latest ON latest.post_id = c1.post_id
    WHERE c1.author IS NOT NULL AND NOT contains(lower(c1.author), 'bot') AND body IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM communities w WHERE starts_with(c1.body, w.welcome_prefix))
)
SELECT 'post' AS kind, post_id AS item_id, post_id, community_id,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS created, score,
       {ulower('selftext')} AS body, {content_tokens('selftext')} AS tokens
FROM latest
UNION ALL
SELECT 'comment', comment_id, post_id, community_id,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000), score,
       {ulower('clean')}, {comment_tokens('clean')}
FROM kept
"""
