"""Influence of authors in the reply network: who is answered by people who are answered.

Influence is passed on along replies: each author gives 85% of theirs to those they answered, in
proportion to their replies, and the rest is shared by all; authors who never answer anyone share
theirs with all too.  The values are found by repeating that step from equal shares until none
changes noticeably.  Every step is one job over the distinct pairs of authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadmill.operators.posts import latest_posts
from threadmill.operators.threads import BOT_MARKER, distinct_comments, kept_author
from threadmill.session import cut_lineage, discard, scratch_dir

DAMPING = 0.85
# Steps end when no value changes by more than this share.  Later steps change it by less than
# DAMPING / (1 - DAMPING) times that in all, which stays below half a percent.
TOLERANCE = 0.0008


def author_replies(posts: DataFrame, post_comments: DataFrame, marker: str = BOT_MARKER) -> tuple[DataFrame, DataFrame]:
    """All authors, and (``source``, ``target``, ``n``): how often one answered the other.

    Missing authors, bots and replies to oneself are left out.
    """
    own = latest_posts(posts, ["author"]).select(F.col("post_id").alias("_post"), F.col("author").alias("_poster"))
    comments = distinct_comments(post_comments, ["post_id", "parent_id", "author", "is_stub"]).where(~F.col("is_stub"))
    names = own.select(F.col("_poster").alias("author")).unionByName(comments.select("author"))
    authors = names.where(kept_author(F.col("author"), marker)).distinct()
    written = comments.where(kept_author(F.col("author"), marker)).select(F.col("author").alias("source"), "post_id", "parent_id")
    answered = comments.select(F.col("comment_id").alias("_parent"), F.col("author").alias("target"))
    to_comments = written.join(answered, F.col("parent_id") == F.col("_parent"))
    to_posts = written.where("parent_id is null").join(own.withColumnRenamed("_poster", "target"), F.col("post_id") == F.col("_post"))
    pairs = to_comments.select("source", "target").unionByName(to_posts.select("source", "target"))
    pairs = pairs.where(kept_author(F.col("target"), marker) & (F.col("source") != F.col("target")))
    return authors, pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def author_influence(authors: DataFrame, replies: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Each author's ``influence`` (all add up to 1) and ``n_replies`` received."""
    spark = authors.sparkSession
    replies = cut_lineage(replies, "replies")
    given = replies.groupBy(F.col("source").alias("author")).agg(F.sum("n").alias("_given"))
    received = replies.groupBy(F.col("target").alias("author")).agg(F.sum("n").alias("n_replies"))
    nodes = authors.join(given, "author", "left").join(received, "author", "left")
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()), "authors")
    number = lambda side: nodes.select(F.col("author").alias(side), F.col("node").alias(f"_{side}"), F.col("_given").alias(f"_{side}_given"))
    edges = replies.join(number("source"), "source").join(number("target"), "target")
    edges = cut_lineage(edges.select(F.col("_source").alias("node"), "_target", (F.col("n") / F.col("_source_given")).alias("share")), "edges")
    n, silent = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("_given").isNull(), 1))).first()
    idle = nodes.select("node", F.col("_given").isNull().alias("silent"))
    values, path = idle.withColumn("r", F.lit(1.0 / max(n, 1))), None
    unshared, change = silent / max(n, 1), 1.0
    while n and change > tolerance:
        passed = edges.join(values.select("node", "r"), "node").groupBy(F.col("_target").alias("node"))
        passed = passed.agg(F.sum(F.col("r") * F.col("share")).alias("_passed"))
        new = (1 - DAMPING) / n + DAMPING * (unshared / n + F.coalesce("_passed", F.lit(0.0)))
        stepped = values.withColumnRenamed("r", "_old").join(passed, "node", "left").withColumn("r", new)
        seen, before, path = Observation("influence"), path, scratch_dir(spark, "influence")
        stepped.observe(
            seen,
            F.max(F.abs(F.col("r") - F.col("_old")) / F.col("r")).alias("change"),
            F.coalesce(F.sum(F.when(F.col("silent"), F.col("r"))), F.lit(0.0)).alias("unshared"),
        ).select("node", "silent", "r").write.parquet(path)
        values = spark.read.parquet(path)
        change, unshared = seen.get["change"], seen.get["unshared"]
        if before:
            discard(spark, before)
    return nodes.join(values.select("node", F.col("r").alias("influence")), "node").select(
        "author", "influence", F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies")
    )
