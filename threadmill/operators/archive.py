"""The whole forum as one row per text: posts and kept comments with their gold text and tokens.

Unlike the layers, which hold a post with all its comments in one row, an archive has no row that
grows with a thread, so a thread may hold any share of all comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as tx
from threadmill.operators.layers import normalize_timestamp, rows_opening_with_prefix, welcome_prefixes
from threadmill.operators.posts import latest_posts
from threadmill.operators.threads import BOT_MARKER, distinct_comments, kept_author, resolve_comment_tree

COLUMNS = ["kind", "item_id", "post_id", "community_id", "created", "score", "body", "tokens"]


def _without_welcomes(comments: DataFrame, communities: DataFrame) -> DataFrame:
    """Comments with a body that opens with no community's welcome text."""
    comments, prefixes = comments.where(F.col("body").isNotNull()), welcome_prefixes(communities)
    if prefixes is not None:
        return comments.where(~tx.starts_with_any(F.col("body"), prefixes))
    table = communities.where(F.col("welcome_prefix").isNotNull())
    return comments.join(rows_opening_with_prefix(comments, ["comment_id"], "body", table), "comment_id", "left_anti")


def archive_texts(posts: DataFrame, post_comments: DataFrame, communities: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Posts (latest retrieval) and the reachable comments that silver keeps, prepared as gold is.

    Replies to dropped comments stay.
    """
    latest = latest_posts(posts, ["community_id", "score", "created_utc", "selftext"])
    post_rows = latest.select(
        F.lit("post").alias("kind"),
        F.col("post_id").alias("item_id"),
        "post_id",
        "community_id",
        normalize_timestamp(F.col("created_utc")).alias("created"),
        "score",
        tx.lowercase(F.col("selftext")).alias("body"),
        tx.content_tokens(F.col("selftext")).alias("tokens"),
    )
    reached = resolve_comment_tree(post_comments, paths=False).where("reachable").select("comment_id")
    details = distinct_comments(post_comments, ["post_id", "author", "body", "score", "created_utc", "is_stub"])
    kept = _without_welcomes(details.where(~F.col("is_stub") & kept_author(F.col("author"), marker)), communities)
    body = tx.strip_links(F.col("body"))
    comment_rows = kept.join(reached, "comment_id").join(latest.select("post_id", "community_id"), "post_id").select(
        F.lit("comment").alias("kind"),
        F.col("comment_id").alias("item_id"),
        "post_id",
        "community_id",
        normalize_timestamp(F.col("created_utc")).alias("created"),
        "score",
        tx.lowercase(body).alias("body"),
        tx.comment_tokens(body).alias("tokens"),
    )
    return post_rows.unionByName(comment_rows).select(*COLUMNS)


def write_archive(texts: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the texts laid out by post, so that readers of some posts open few files.

    A long thread goes on over as many files as it needs.
    """
    placed = texts.repartitionByRange("post_id", "kind", "item_id").sortWithinPartitions("post_id", "kind", "item_id")
    placed.write.format(fmt).save(path)
