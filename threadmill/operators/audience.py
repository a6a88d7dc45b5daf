"""Who comments where: audiences that communities share, and accounts that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.community import community_comments
from threadmill.operators.threads import BOT_MARKER, kept_author


def community_overlap(posts: DataFrame, post_comments: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Per pair of communities: how many commenters each has and how many they share.

    An author counts once per community, so a pair of communities meets once per shared author.
    """
    written = community_comments(post_comments, posts, ["author"]).where(kept_author(F.col("author"), marker))
    members = written.select("community_id", "author").distinct()
    sizes = members.groupBy("community_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: members.select("author", F.col("community_id").alias(f"community_{name}"))
    shared = side("a").join(side("b"), "author").where("community_a < community_b")
    pairs = shared.groupBy("community_a", "community_b").agg(F.count(F.lit(1)).alias("n_shared"))
    for name in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("community_id").alias(f"community_{name}"), F.col("n").alias(f"n_{name}")), f"community_{name}")
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select("community_a", "community_b", "n_a", "n_b", "n_shared", jaccard.alias("jaccard"))


def coordinated_commenters(
    post_comments: DataFrame, seconds: int = 60, min_posts: int = 3, marker: str = BOT_MARKER
) -> DataFrame:
    """Pairs of authors who comment on the same posts within ``seconds``, on at least ``min_posts`` posts.

    Times are dealt to slots of that length and compared with the slots beside them, so a long
    thread is compared moment by moment, spread over many tasks.  Authors on fewer posts than
    ``min_posts`` cannot be in a pair and are left out before.
    """
    dated = ~F.col("is_stub") & F.col("created_utc").isNotNull() & kept_author(F.col("author"), marker)
    written = post_comments.where(dated).select("post_id", "author", F.floor("created_utc").alias("at")).distinct()
    active = written.select("post_id", "author").distinct().groupBy("author").agg(F.count(F.lit(1)).alias("n_posts"))
    active = active.where(F.col("n_posts") >= min_posts)
    moments = written.join(active.select("author"), "author").withColumn("slot", F.floor(F.col("at") / seconds))
    near = moments.select(
        "post_id",
        F.col("author").alias("author_b"),
        F.col("at").alias("_at_b"),
        F.explode(F.array(*[F.col("slot") + step for step in (-1, 0, 1)])).alias("slot"),
    )
    met = moments.withColumnRenamed("author", "author_a").join(near, ["post_id", "slot"]).where(
        (F.col("author_a") < F.col("author_b")) & (F.abs(F.col("at") - F.col("_at_b")) <= seconds)
    )
    pairs = met.select("author_a", "author_b", "post_id").distinct().groupBy("author_a", "author_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("n_posts")).where(F.col("n_posts") >= min_posts)
    for name in ("a", "b"):
        pairs = pairs.join(active.select(F.col("author").alias(f"author_{name}"), F.col("n_posts").alias(f"n_posts_{name}")), f"author_{name}")
    return pairs.select("author_a", "author_b", "n_posts", "n_posts_a", "n_posts_b")
