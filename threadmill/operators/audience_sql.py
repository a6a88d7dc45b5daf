"""DuckDB statements of the reports in ``audience``."""

from threadmill.operators.sql_common import COMMUNITY_COMMENTS

COMMUNITY_OVERLAP_SQL = f"""
WITH {COMMUNITY_COMMENTS},
m AS (SELECT DISTINCT community_id, author FROM cc WHERE author IS NOT NULL AND NOT contains(lower(author), 'bot')),
n AS (SELECT community_id, count(*) AS n FROM m GROUP BY 1),
s AS (SELECT a.community_id AS community_a, b.community_id AS community_b, count(*) AS n_shared
      FROM m a JOIN m b ON a.author = b.author AND a.community_id < b.community_id GROUP BY 1, 2)
SELECT community_a, community_b, na.n AS n_a, nb.n AS n_b, n_shared, n_shared / (na.n + nb.n - n_shared) AS jaccard
FROM s JOIN n na ON na.community_id = community_a JOIN n nb ON nb.community_id = community_b
"""

COORDINATED_COMMENTERS_SQL = """
WITH c AS (SELECT DISTINCT post_id, author, floor(created_utc) AS at FROM post_comments
           WHERE NOT is_stub AND created_utc IS NOT NULL AND author IS NOT NULL AND NOT contains(lower(author), 'bot')),
n AS (SELECT author, count(DISTINCT post_id) AS n FROM c GROUP BY 1),
p AS (SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.post_id) AS n_posts
      FROM c a JOIN c b ON a.post_id = b.post_id AND a.author < b.author AND abs(a.at - b.at) <= 60 GROUP BY 1, 2)
SELECT author_a, author_b, n_posts, na.n AS n_posts_a, nb.n AS n_posts_b
FROM p JOIN n na ON na.author = author_a JOIN n nb ON nb.author = author_b WHERE n_posts >= 3
"""
