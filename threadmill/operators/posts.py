"""Landed posts: latest retrievals, community scans, listings and message shaping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ranking import top_n_within


def latest_post_versions(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per post_id: its latest retrieval, plus how often it was retrieved.

    Rows equal in (post_id, retrieved_at) are copies and count once.  One aggregation with
    map-side combining, so a post retrieved many times costs no more.  ``columns`` limits
    the carried columns to what the caller needs, so unused ones (such as a long
    ``selftext``) are neither scanned nor shuffled.
    """
    if columns is not None:
        posts = posts.select("post_id", "retrieved_at", *[c for c in columns if c not in ("post_id", "retrieved_at")])
    cols = [c for c in posts.columns if c != "post_id"]
    latest = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*cols), F.col("retrieved_at")).alias("_row"),
        F.count_distinct("retrieved_at").alias("n_retrievals"),
        F.min("retrieved_at").alias("first_retrieved_at"),
    )
    return latest.select("post_id", "_row.*", "n_retrievals", "first_retrieved_at")


def latest_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest retrieval of each post (optionally only ``columns``), without retrieval counts."""
    if columns is not None:
        posts = posts.select("post_id", "retrieved_at", *[c for c in columns if c not in ("post_id", "retrieved_at")])
    cols = [c for c in posts.columns if c != "post_id"]
    latest = posts.groupBy("post_id").agg(F.max_by(F.struct(*cols), F.col("retrieved_at")).alias("_row"))
    return latest.select("post_id", "_row.*")


def scan_posts(posts: DataFrame, communities: DataFrame, names: Iterable[str] | DataFrame) -> DataFrame:
    """Every landed post row of the named communities (exact names), repeats kept.

    ``names`` is a list of community names, or a one-column DataFrame of them (matched by a
    join, so the set may be of any size).
    """
    if isinstance(names, DataFrame):
        wanted = names.select(F.col(names.columns[0]).alias("name")).distinct()
        chosen = communities.join(wanted, "name", "left_semi")
    else:
        chosen = communities.where(F.col("name").isin(list(names)))
    chosen = chosen.select("community_id", F.col("name").alias("community_name"))
    return posts.join(chosen, "community_id").select(
        "post_id", "community_name", "title", "selftext", "url", "score", "created_utc", "retrieved_at"
    )


def _listing(latest: DataFrame, communities: DataFrame, order: list[Column], n: int, category: str) -> DataFrame:
    known = latest.join(communities.select("community_id"), "community_id", "left_semi")
    ranked = top_n_within(known, ["community_id"], order, n)
    return ranked.withColumn("category", F.lit(category))


def listing_new(latest: DataFrame, communities: DataFrame, n: int = 5) -> DataFrame:
    """The n newest posts of each community (ties to the smaller post_id), tagged new."""
    return _listing(latest, communities, [F.desc("created_utc"), F.asc("post_id")], n, "new")


def listing_hot(
    latest: DataFrame, communities: DataFrame, n: int = 5, rank_by: str = "score"
) -> DataFrame:
    """The top n posts of each community by ``rank_by`` descending, tagged hot."""
    return _listing(latest, communities, [F.desc(rank_by), F.asc("post_id")], n, "hot")


def listing_union(new: DataFrame, hot: DataFrame) -> DataFrame:
    """New rows then hot rows per community, as a bag; ``seq`` numbers them in that order."""
    cols = ["community_id", "category", "rank", "post_id"]
    both = new.select(*cols).unionByName(hot.select(*cols))
    new_count = new.groupBy("community_id").agg(F.count(F.lit(1)).alias("_a"))
    seq = F.when(F.col("category") == "new", F.col("rank")).otherwise(F.coalesce(F.col("_a"), F.lit(0)) + F.col("rank"))
    return both.join(new_count, "community_id", "left").select(
        "community_id", seq.cast("int").alias("seq"), "category", "rank", "post_id"
    )


def project_posts(latest: DataFrame, category: str | Column = "new") -> DataFrame:
    """Posts shaped as message records: selftext renamed post_body, category added."""
    cat = category if isinstance(category, Column) else F.lit(category)
    return latest.select(
        "post_id",
        cat.alias("category"),
        "title",
        "score",
        "url",
        "created_utc",
        F.col("selftext").alias("post_body"),
    )
