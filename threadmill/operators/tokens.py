"""Word statistics over post bodies and comments: frequencies, bags of words, tf-idf,
vocabularies and top words.

Tokens are exploded to one row per occurrence and counted with grouped aggregations, which
combine map-side before the shuffle; no token list is ever gathered into one row or task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as tx
from threadmill.functions.time import utc_week_start
from threadmill.operators.layers import rows_opening_with_prefix, welcome_prefixes
from threadmill.operators.posts import latest_posts
from threadmill.operators.ranking import global_row_number, top_n_within
from threadmill.operators.threads import distinct_comments, kept_author
from threadmill.session import cut_lineage


def post_tokens(posts: DataFrame, pattern: str = tx.ASCII_WORD) -> DataFrame:
    """Latest retrieval of each post with its body's content tokens."""
    return latest_posts(posts, ["community_id", "created_utc", "selftext"]).select(
        "post_id", "community_id", "created_utc", tx.content_tokens(F.col("selftext"), pattern).alias("tokens")
    )


def _post_token_counts(posts: DataFrame, pattern: str = tx.ASCII_WORD) -> DataFrame:
    """One row per (post, token) with ``tf``, the token's occurrences in the post."""
    exploded = post_tokens(posts, pattern).select(
        "post_id", "community_id", "created_utc", F.explode("tokens").alias("token")
    )
    return exploded.groupBy("post_id", "community_id", "created_utc", "token").agg(F.count(F.lit(1)).alias("tf"))


def token_frequencies_by_community(posts: DataFrame) -> DataFrame:
    """Per community and content word of post bodies: total occurrences and posts containing
    it.
    """
    return (
        _post_token_counts(posts)
        .groupBy("community_id", "token")
        .agg(F.sum("tf").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts"))
    )


def term_document_counts(posts: DataFrame) -> DataFrame:
    """Bag of words: one row per (post, content word) with its count in the post."""
    return _post_token_counts(posts).select("post_id", "token", "tf")


def tfidf_post_terms(posts: DataFrame) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)), N the number of posts with or without tokens.

    The bag of words feeds both the document frequencies and the weights, so it is written
    once: otherwise every post body would be tokenized twice.
    """
    n_posts = posts.select("post_id").distinct().count()
    tdc = cut_lineage(term_document_counts(posts), "term-counts")
    df = tdc.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(n_posts) + 1) / (F.col("df") + 1))
    return tdc.join(df, "token").select("post_id", "token", "tf", "df", idf.alias("idf")).withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    )


def topic_model_vocabulary(posts: DataFrame, min_df: int = 5) -> DataFrame:
    """Words in at least ``min_df`` posts, numbered from 0 by df, occurrences, then token."""
    stats = (
        _post_token_counts(posts)
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("n_occurrences"))
        .where(F.col("df") >= min_df)
    )
    numbered = global_row_number(stats, [F.desc("df"), F.desc("n_occurrences"), F.asc("token")], "_n")
    return numbered.select("token", (F.col("_n") - 1).cast("int").alias("term_index"), "df", "n_occurrences")


def top_tokens_per_community_week(posts: DataFrame, n: int = 10) -> DataFrame:
    """The n content words used in most posts of each community and week (Monday start), ties
    by occurrences then word.
    """
    counts = (
        _post_token_counts(posts)
        .withColumn("week_start", utc_week_start(F.col("created_utc")))
        .groupBy("community_id", "week_start", "token")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("tf").alias("_occ"))
    )
    top = top_n_within(
        counts, ["community_id", "week_start"], [F.desc("n"), F.desc("_occ"), F.asc("token")], n
    )
    return top.select("community_id", "week_start", F.col("rank").cast("int").alias("rank"), "token", "n")


def kept_comment_tokens(post_comments: DataFrame, prefixes: Sequence[str] | DataFrame) -> DataFrame:
    """Content tokens of the comments extraction keeps and silver does not drop.

    One row per comment_id: non-stub, with a non-bot author, not opening with a welcome
    prefix.  ``prefixes`` is the prefix list, or a communities table when the list may be
    too large to inline (then matched by an equi-join on comment heads).
    """
    comments = distinct_comments(post_comments, ["post_id", "author", "body", "is_stub"]).where(
        ~F.col("is_stub") & kept_author(F.col("author"))
    )
    if isinstance(prefixes, DataFrame):
        inline = welcome_prefixes(prefixes)
        if inline is None:
            table = prefixes.where(F.col("welcome_prefix").isNotNull())
            opening = rows_opening_with_prefix(comments, ["comment_id"], "body", table)
            comments = comments.join(opening, "comment_id", "left_anti")
            prefixes = []
        else:
            prefixes = inline
    if prefixes:
        comments = comments.where(~F.coalesce(tx.starts_with_any(F.col("body"), prefixes), F.lit(False)))
    return comments.select("comment_id", "post_id", tx.comment_tokens(F.col("body")).alias("tokens"))


def comment_token_frequencies(post_comments: DataFrame, prefixes: Sequence[str] | DataFrame) -> DataFrame:
    """Per content word of kept comments: occurrences, comments containing it and distinct
    posts among those.
    """
    per_comment = (
        kept_comment_tokens(post_comments, prefixes)
        .select("comment_id", "post_id", F.explode("tokens").alias("token"))
        .groupBy("token", "comment_id", "post_id")
        .agg(F.count(F.lit(1)).alias("_occ"))
    )
    return per_comment.groupBy("token").agg(
        F.sum("_occ").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("post_id").alias("n_posts"),
    )


def approx_top_tokens(post_comments: DataFrame, prefixes: Sequence[str] | DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent comment words.

    Counts come from an exact map-side-combined aggregation, which is within any error bound
    a sketch would give and costs one shuffle of distinct tokens.
    """
    counts = (
        kept_comment_tokens(post_comments, prefixes)
        .select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return counts.orderBy(F.desc("est_count"), F.asc("token")).limit(k)


def unicode_token_frequencies(posts: DataFrame) -> DataFrame:
    """Post word counts with the Unicode word pattern, so accented, Arabic and other scripts
    stay whole.
    """
    per_post = (
        post_tokens(posts, tx.UNICODE_WORD)
        .select("post_id", F.explode("tokens").alias("token"))
        .groupBy("token", "post_id")
        .agg(F.count(F.lit(1)).alias("_occ"))
    )
    return per_post.groupBy("token").agg(F.sum("_occ").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts"))


def gold_comment_tokens_flat(gold: DataFrame) -> DataFrame:
    """One row per comment token of the gold table, with comment and token positions."""
    comments = gold.select("id", F.posexplode("comments").alias("comment_pos", "_c"))
    return comments.select(
        "id",
        F.col("comment_pos").cast("int").alias("comment_pos"),
        F.col("_c.score").alias("comment_score"),
        F.posexplode("_c.tokens").alias("token_pos", "token"),
    ).select("id", "comment_pos", F.col("token_pos").cast("int").alias("token_pos"), "token", "comment_score")
