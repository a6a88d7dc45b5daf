"""Per-community reports over landed posts and comments.

A comment belongs to the community of its post's latest retrieval; comments of posts that
were never landed are left out.  Every report is a grouped aggregation with map-side
combining, so a community holding a large share of all rows is pre-aggregated in each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as tx
from threadmill.functions.time import iso_weekday, utc_day, utc_hour, utc_month
from threadmill.operators.posts import latest_posts
from threadmill.operators.ranking import top_n_within
from threadmill.operators.threads import BOT_MARKER, distinct_comments


COMMENT_COLUMNS = ["post_id", "author", "body", "score", "created_utc", "is_stub"]


def community_comments(
    post_comments: DataFrame, posts: DataFrame, columns: list[str] | None = None, latest: DataFrame | None = None
) -> DataFrame:
    """Non-stub comments, one per comment_id, with their post's community_id.

    ``columns`` lists the comment columns a report needs; only those are scanned and shuffled.
    ``latest`` may pass the latest posts a report already computed, so they are not
    aggregated twice.
    """
    latest = latest if latest is not None else latest_posts(posts, ["community_id"])
    owners = latest.select("post_id", "community_id")
    wanted = ["post_id", "is_stub", *[c for c in (columns or COMMENT_COLUMNS) if c not in ("post_id", "is_stub")]]
    comments = distinct_comments(post_comments, wanted).where(~F.col("is_stub"))
    return comments.join(owners, "post_id")


def community_activity_daily(posts: DataFrame, post_comments: DataFrame) -> DataFrame:
    """Per community and UTC day: posts created, comments made, distinct commenters and the
    mean latest score of that day's posts (null without posts).
    """
    latest = latest_posts(posts, ["community_id", "created_utc", "score"])
    post_days = latest.groupBy("community_id", utc_day(F.col("created_utc")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_post_score")
    )
    comment_days = (
        community_comments(post_comments, posts, ["author", "created_utc"], latest)
        .groupBy("community_id", utc_day(F.col("created_utc")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_comments"), F.count_distinct("author").alias("n_commenters"))
    )
    both = post_days.join(comment_days, ["community_id", "day"], "full")
    return both.where(F.col("day").isNotNull()).select(
        "community_id",
        "day",
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        F.coalesce("n_comments", F.lit(0)).alias("n_comments"),
        F.coalesce("n_commenters", F.lit(0)).alias("n_commenters"),
        "avg_post_score",
    )


def bot_comment_share(posts: DataFrame, post_comments: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Per community: comments, those without author, those whose author contains the bot
    marker, and the shares the author filters would remove.
    """
    author = F.col("author")
    counts = community_comments(post_comments, posts, ["author"]).groupBy("community_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(author.isNull(), 1)).alias("n_authorless"),
        F.count(F.when(F.lower(author).contains(marker), 1)).alias("n_bot"),
    )
    return counts.select(
        "*",
        (F.col("n_bot") / F.col("n_comments")).alias("bot_share"),
        ((F.col("n_bot") + F.col("n_authorless")) / F.col("n_comments")).alias("removed_share"),
    )


def boilerplate_comment_share(
    communities: DataFrame, posts: DataFrame, post_comments: DataFrame
) -> DataFrame:
    """Welcome comments the exact-prefix rule removes, and near variants it misses."""
    with_prefix = communities.where(F.col("welcome_prefix").isNotNull()).select("community_id", "welcome_prefix")
    comments = community_comments(post_comments, posts, ["body"]).where(F.col("body").isNotNull())
    joined = comments.join(with_prefix, "community_id")
    body, prefix = F.col("body"), F.col("welcome_prefix")
    exact = body.startswith(prefix)
    relaxed_body = F.regexp_replace(F.lower(body), r"^\s+", "")
    relaxed_prefix = F.lower(F.regexp_replace(prefix, r"^\n", ""))
    variant = ~exact & relaxed_body.startswith(relaxed_prefix)
    counts = joined.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(exact, 1)).alias("n_exact"),
        F.count(F.when(variant, 1)).alias("n_variant"),
    )
    return with_prefix.select("community_id").join(counts, "community_id", "left").select(
        "community_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_comments", "n_exact", "n_variant")],
    )


def deleted_content_rate(posts: DataFrame, post_comments: DataFrame) -> DataFrame:
    """Per community and UTC month of the comment: comments, authorless ones, bodies exactly
    '[deleted]' or '[removed]', and the deleted share.
    """
    body = F.col("body")
    counts = (
        community_comments(post_comments, posts, ["author", "body", "created_utc"])
        .groupBy("community_id", utc_month(F.col("created_utc")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count(F.when(F.col("author").isNull(), 1)).alias("n_no_author"),
            F.count(F.when(body == "[deleted]", 1)).alias("n_deleted"),
            F.count(F.when(body == "[removed]", 1)).alias("n_removed"),
        )
    )
    return counts.withColumn("deleted_share", (F.col("n_deleted") + F.col("n_removed")) / F.col("n_comments"))


def top_posts_per_community_day(posts: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-scored posts created in each community on each UTC day (ties to the
    smaller post_id).
    """
    latest = latest_posts(posts, ["community_id", "created_utc", "score", "title"]).withColumn(
        "day", utc_day(F.col("created_utc"))
    )
    top = top_n_within(latest, ["community_id", "day"], [F.desc("score"), F.asc("post_id")], n)
    return top.select("community_id", "day", F.col("rank").cast("int").alias("rank"), "post_id", "score", "title")


def hourly_posting_profile(posts: DataFrame) -> DataFrame:
    """Posts per community by ISO weekday and UTC hour, with each cell's share of the
    community's posts.
    """
    latest = latest_posts(posts, ["community_id", "created_utc"])
    counts = latest.groupBy(
        "community_id",
        iso_weekday(utc_day(F.col("created_utc"))).alias("dow"),
        utc_hour(F.col("created_utc")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_posts"))
    totals = counts.groupBy("community_id").agg(F.sum("n_posts").alias("_total"))
    return counts.join(totals, "community_id").select(
        "community_id", "dow", "hour", "n_posts", (F.col("n_posts") / F.col("_total")).alias("share")
    )


def score_bucket(score):
    """The histogram bucket of a comment score: negative, 0, 1, 2-9, 10-99 or 100+."""
    return (
        F.when(score < 0, "negative")
        .when(score == 0, "0")
        .when(score == 1, "1")
        .when(score < 10, "2-9")
        .when(score < 100, "10-99")
        .otherwise("100+")
    )


def comment_score_histogram(posts: DataFrame, post_comments: DataFrame) -> DataFrame:
    """Comments with a score per community and score bucket."""
    comments = community_comments(post_comments, posts, ["score"]).where(F.col("score").isNotNull())
    return comments.groupBy("community_id", score_bucket(F.col("score")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


def reply_latency_quantiles(posts: DataFrame, post_comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of time to first reply; rank error about 1/accuracy."""
    latest = latest_posts(posts, ["community_id", "created_utc"]).select(
        "post_id", "community_id", F.col("created_utc").alias("_posted")
    )
    first = (
        post_comments.select("post_id", "created_utc", "is_stub")
        .where(~F.col("is_stub") & F.col("created_utc").isNotNull())
        .groupBy("post_id")
        .agg(F.min("created_utc").alias("_first"))
    )
    latency = latest.join(first, "post_id").select("community_id", (F.col("_first") - F.col("_posted")).alias("lat"))
    q = F.percentile_approx("lat", [0.5, 0.9, 0.99], accuracy)
    return latency.groupBy("community_id").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q")).select(
        "community_id",
        "n_posts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_authors(posts: DataFrame, post_comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct commenting authors per community and month."""
    comments = community_comments(post_comments, posts, ["author", "created_utc"]).where(F.col("author").isNotNull())
    return comments.groupBy("community_id", utc_month(F.col("created_utc")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.approx_count_distinct("author", rsd).cast("long").alias("approx_authors"),
    )


def reported_vs_landed_comments(posts: DataFrame, post_comments: DataFrame) -> DataFrame:
    """Per post: the comment count the service reports (latest retrieval), the comments and
    placeholders actually landed, and the gap.
    """
    latest = latest_posts(posts, ["num_comments"]).select("post_id", F.col("num_comments").alias("reported"))
    landed = distinct_comments(post_comments, ["post_id", "is_stub"]).groupBy("post_id").agg(
        F.count(F.when(~F.col("is_stub"), 1)).alias("landed"),
        F.count(F.when(F.col("is_stub"), 1)).alias("stubs"),
    )
    joined = latest.join(landed, "post_id", "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    return joined.select(
        "post_id",
        "reported",
        landed_n.alias("landed"),
        F.coalesce(F.col("stubs"), F.lit(0)).cast("long").alias("stubs"),
        (F.col("reported") - landed_n).alias("gap"),
    )


def link_hosts_in_comments(posts: DataFrame, post_comments: DataFrame) -> DataFrame:
    """Per community and host: links in comment bodies pointing there, and comments with at
    least one such link.
    """
    comments = community_comments(post_comments, posts, ["body"]).where(F.col("body").isNotNull())
    links = comments.select(
        "community_id", "comment_id", F.explode(tx.link_hosts(F.lower(F.col("body")))).alias("host")
    )
    return links.groupBy("community_id", "host").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("comment_id").alias("n_comments")
    )
