"""DuckDB statements of the comment-thread operators in ``threads``."""

from threadmill.operators.sql_common import DISTINCT_COMMENTS

# Reachable comments with depth and sibling path, by a recursive walk down from the post.
TREE = f"""{DISTINCT_COMMENTS},
n AS (SELECT comment_id, post_id, parent_id, position FROM c1 WHERE NOT is_stub),
tree(comment_id, post_id, depth, path) AS (
    SELECT comment_id, post_id, 1, [position] FROM n WHERE parent_id IS NULL
    UNION ALL
    SELECT n.comment_id, n.post_id, tree.depth + 1, list_append(tree.path, n.position)
    FROM tree JOIN n ON n.parent_id = tree.comment_id AND n.post_id = tree.post_id
),
flat AS (
    SELECT comment_id, post_id, CAST(depth AS INTEGER) AS depth, path,
           row_number() OVER (PARTITION BY post_id ORDER BY depth, path, comment_id) AS bfs_order
    FROM tree
)"""

FLATTEN_COMMENT_TREE_SQL = f"""
WITH RECURSIVE {TREE}
SELECT comment_id, post_id, depth, path, bfs_order FROM flat
"""

NEST_COMMENTS_SQL = f"""
WITH RECURSIVE {TREE},
kept AS (SELECT flat.post_id, flat.bfs_order, c1.body, c1.score, c1.created_utc
         FROM flat JOIN c1 USING (comment_id)
         WHERE c1.author IS NOT NULL AND NOT contains(lower(c1.author), 'bot')),
lists AS (SELECT post_id, list({{'body': body, 'score': score, 'created_utc': created_utc}} ORDER BY bfs_order) AS comments
          FROM kept GROUP BY post_id)
SELECT p.post_id, coalesce(lists.comments, []) AS comments
FROM (SELECT DISTINCT post_id FROM posts) p LEFT JOIN lists USING (post_id)
"""

THREAD_STATS_PER_POST_SQL = f"""
WITH RECURSIVE {TREE},
s AS (SELECT post_id,
             count(*) FILTER (WHERE NOT is_stub) AS n_comments,
             count(*) FILTER (WHERE is_stub) AS n_stubs,
             count(*) FILTER (WHERE NOT is_stub AND parent_id IS NULL) AS n_top_level,
             count(DISTINCT author) FILTER (WHERE NOT is_stub) AS n_authors
      FROM c1 GROUP BY post_id),
r AS (SELECT post_id, max(depth) AS max_depth, count(*) AS n_reached FROM flat GROUP BY post_id)
SELECT post_id, n_comments, n_stubs, n_top_level, CAST(coalesce(max_depth, 0) AS INTEGER) AS max_depth,
       n_comments - coalesce(n_reached, 0) AS n_unreachable, n_authors
FROM s LEFT JOIN r USING (post_id)
"""

ORPHAN_COMMENTS_SQL = f"""
WITH {DISTINCT_COMMENTS}
SELECT comment_id, post_id, parent_id, post_id IN (SELECT post_id FROM posts) AS post_landed
FROM c1
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT comment_id FROM post_comments)
"""

DROP_COMMENT_STUBS_SQL = """
SELECT comment_id, post_id, parent_id, position, author, body, score, created_utc FROM post_comments WHERE NOT is_stub
"""

DROP_AUTHORLESS_COMMENTS_SQL = """
SELECT comment_id, post_id, author, body, score, created_utc FROM post_comments WHERE author IS NOT NULL
"""

DROP_BOT_COMMENTS_SQL = """
SELECT comment_id, post_id, author, body FROM post_comments
WHERE author IS NULL OR NOT contains(lower(author), 'bot')
"""
