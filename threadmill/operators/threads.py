"""Comment threads: cleaning filters, tree flattening, nesting and thread statistics.

Landed comments form a forest per post through ``parent_id``.  Flattening resolves every
comment's depth and sibling path by pointer jumping: each round, every unresolved comment
jumps to its ancestor's ancestor and prepends that ancestor's path segment, so a thread of
depth d is resolved in about log2(d) rounds of one equi-join each, instead of d rounds of a
recursive query.  A round writes only the comments that it moved, apart by their new status:
resolved ones are written once, and the pending ones of a round go when the next is written.
Once few comments are pending (measured while the round is written), they are broadcast and the
resolved ones are probed without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.ranking import WINDOW_GROUP_LIMIT, row_number_within
from threadmill.session import discard, scratch_dir

BOT_MARKER = "bot"

_RESOLVED, _PENDING, _UNREACHABLE = "resolved", "pending", "unreachable"


def distinct_comments(post_comments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per comment_id.

    Rows equal in comment_id are exact copies, so a hash ``distinct`` over the needed
    ``columns`` (comment_id among them) removes them without a sort-based aggregation.
    """
    if columns is not None:
        post_comments = post_comments.select("comment_id", *[c for c in columns if c != "comment_id"])
    return post_comments.distinct()


def drop_comment_stubs(comments: DataFrame) -> DataFrame:
    """Remove 'load more' placeholders; what they hide is not fetched."""
    return comments.where(~F.col("is_stub"))


def drop_authorless_comments(comments: DataFrame) -> DataFrame:
    """Drop comments from deleted accounts (null author; an empty name is still an author)."""
    return comments.where(F.col("author").isNotNull())


def drop_bot_comments(comments: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Drop comments whose lowercased author contains ``marker``; null authors stay."""
    return comments.where(F.col("author").isNull() | ~F.lower(F.col("author")).contains(marker.lower()))


def kept_author(author, marker: str = BOT_MARKER):
    """True for an author the extraction keeps: present and not a bot."""
    return author.isNotNull() & ~F.lower(author).contains(marker.lower())


# ---- tree resolution -------------------------------------------------------------------------


def _initial_state(nodes: DataFrame, segment: Column) -> DataFrame:
    parents = nodes.select(
        F.col("post_id").alias("_ppost"), F.col("comment_id").alias("_pid"), F.lit(True).alias("_found")
    )
    linked = nodes.join(
        parents,
        (F.col("post_id") == F.col("_ppost")) & (F.col("parent_id") == F.col("_pid")),
        "left",
    )
    status = (
        F.when(F.col("parent_id").isNull(), F.lit(_RESOLVED))
        .when(F.col("_found"), F.lit(_PENDING))
        .otherwise(F.lit(_UNREACHABLE))
    )
    return linked.select(
        "comment_id",
        "post_id",
        F.when(status == _PENDING, F.col("parent_id")).alias("anc"),
        segment.alias("seg"),
        status.alias("status"),
    )


def _jump(pending: DataFrame, state: DataFrame, joined: Callable[[str, str], Column]) -> DataFrame:
    """One pointer-jumping round for the pending comments.

    Every pending comment's ancestor is a landed comment of the same post, so it is always
    found in ``state`` and the join is an inner equi-join; ``pending`` may be marked for
    broadcast, and then the state is probed without a shuffle.
    """
    ancestors = state.select(
        F.col("comment_id").alias("anc"),
        F.col("status").alias("_astatus"),
        F.col("anc").alias("_aanc"),
        F.col("seg").alias("_aseg"),
    )
    return pending.drop("status").join(ancestors, "anc").select(
        "comment_id",
        "post_id",
        F.when(F.col("_astatus") == _PENDING, F.col("_aanc")).alias("anc"),
        F.when(F.col("_astatus") != _UNREACHABLE, joined("_aseg", "seg")).otherwise(F.col("seg")).alias("seg"),
        F.col("_astatus").alias("status"),
    )


# The pending comments are broadcast to the jump join when their estimated size (ids plus
# path segments, measured each round) is at most this many bytes.
BROADCAST_PENDING_BYTES = 64 * 1024 * 1024


class _Rounds:
    """The comments by status, each row written by the round that last changed it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, list[str]] = {_RESOLVED: [], _PENDING: [], _UNREACHABLE: []}
        self.n_pending = self.pending_bytes = self.n_rows = 0

    def write(self, moved: DataFrame, length: Column) -> None:
        """Write a round's changed rows; counts are observed on the way, so no job reads them again."""
        seen, path = Observation("tree_round"), scratch_dir(self.spark, "tree")
        count = lambda status: F.count(F.when(F.col("status") == status, 1)).alias(status)
        length = F.coalesce(F.sum(F.when(F.col("status") == _PENDING, length)), F.lit(0)).alias("positions")
        observed = moved.observe(seen, *[count(status) for status in self.paths], length)
        observed.write.partitionBy("status").parquet(path)
        counts, done = seen.get, self.paths[_PENDING]
        self.schema = moved.drop("status").schema
        self.paths[_PENDING] = []
        for status, paths in self.paths.items():
            if counts[status]:
                paths.append(f"{path}/status={status}")
        self.n_rows = self.n_rows or sum(counts[status] for status in self.paths)
        self.n_pending, self.pending_bytes = counts[_PENDING], 48 * counts[_PENDING] + 4 * counts["positions"]
        for old in done:
            discard(self.spark, old)

    def read(self, *statuses: str) -> DataFrame:
        parts = [
            (self.spark.read.schema(self.schema).parquet(*self.paths[s]) if self.paths[s] else self.spark.createDataFrame([], self.schema))
            .withColumn("status", F.lit(s))
            for s in statuses
        ]
        return reduce(DataFrame.unionByName, parts)


def resolve_comment_tree(comments: DataFrame, paths: bool = True) -> DataFrame:
    """Resolve each non-stub comment (one per comment_id) to its place in its thread.

    Output: ``comment_id, post_id, reachable, path`` where ``path`` lists the positions from
    the top-level comment down to this one (null when unreachable); without ``paths`` there is
    the ``depth`` instead.  A comment is reachable when every parent up to the post is landed,
    non-stub and in the same post.  Parent cycles, should the data hold any, end unreachable.
    """
    nodes = (
        distinct_comments(comments, ["post_id", "parent_id", "position", "is_stub"])
        .where(~F.col("is_stub"))
        .select("comment_id", "post_id", "parent_id", "position")
    )
    if paths:
        segment, joined, length = F.array("position"), lambda above, own: F.concat(above, own), F.size("seg")
    else:
        segment, joined, length = F.lit(1), lambda above, own: F.col(above) + F.col(own), F.lit(1)
    rounds = _Rounds(comments.sparkSession)
    rounds.write(_initial_state(nodes, segment), length)
    # Comments still pending after log2(N) + 1 jumps have a parent chain that loops and never reaches the post.
    for _ in range(max(1, math.ceil(math.log2(max(rounds.n_rows, 2)))) + 1):
        if not rounds.n_pending:
            break
        pending = rounds.read(_PENDING)
        side = F.broadcast(pending) if rounds.pending_bytes <= BROADCAST_PENDING_BYTES else pending
        rounds.write(_jump(side, rounds.read(_RESOLVED, _UNREACHABLE, _PENDING), joined), length)
    reachable = F.col("status") == _RESOLVED
    return rounds.read(_RESOLVED, _UNREACHABLE, _PENDING).select(
        "comment_id",
        "post_id",
        reachable.alias("reachable"),
        F.when(reachable, F.col("seg")).alias("path" if paths else "depth"),
    )


def flatten_comment_tree(comments: DataFrame, window_group_limit: int = WINDOW_GROUP_LIMIT) -> DataFrame:
    """Every reachable comment with depth, sibling path and breadth-first order per post.

    ``bfs_order`` numbers a post's comments from 1 by (depth, path, comment_id); once a
    thread exceeds ``window_group_limit`` comments the numbering is spread over many tasks,
    so one huge thread is not sorted by one task.
    """
    resolved = resolve_comment_tree(comments).where("reachable")
    flat = resolved.select("comment_id", "post_id", F.size("path").cast("int").alias("depth"), "path")
    numbered = row_number_within(flat, ["post_id"], ["depth", "path", "comment_id"], "bfs_order", window_group_limit)
    return numbered.select(
        "comment_id", "post_id", "depth", "path", F.col("bfs_order").cast("long").alias("bfs_order")
    )


def kept_thread_comments(comments: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Reachable comments in breadth-first order, minus authorless and bot comments.

    Filtering comes after flattening, so a person's reply to a bot stays.
    """
    flat = flatten_comment_tree(comments)
    details = distinct_comments(comments, ["author", "body", "score", "created_utc"])
    return flat.join(details, "comment_id").where(kept_author(F.col("author"), marker))


def nest_comments(post_ids: DataFrame, kept: DataFrame) -> DataFrame:
    """Attach each post's kept comments, in bfs_order, as a list of (body, score, created_utc).

    ``post_ids`` holds one row per post; a post with no kept comments gets [] (never null).
    The list of one post is one row, so a single thread must fit in one task's memory.
    """
    lists = kept.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("bfs_order", "body", "score", "created_utc"))).alias("_sorted")
    )
    comments = F.transform(
        "_sorted",
        lambda c: F.struct(c["body"].alias("body"), c["score"].alias("score"), c["created_utc"].alias("created_utc")),
    )
    empty = F.array().cast("array<struct<body:string,score:int,created_utc:double>>")
    return post_ids.join(lists.select("post_id", comments.alias("comments")), "post_id", "left").withColumn(
        "comments", F.coalesce(F.col("comments"), empty)
    )


def thread_stats_per_post(post_comments: DataFrame) -> DataFrame:
    """Per post of the comment table: size, placeholders, top level, depth, reach, authors."""
    comments = distinct_comments(post_comments, ["post_id", "parent_id", "position", "author", "is_stub"])
    real = ~F.col("is_stub")
    sizes = comments.groupBy("post_id").agg(
        F.count(F.when(real, 1)).alias("n_comments"),
        F.count(F.when(F.col("is_stub"), 1)).alias("n_stubs"),
        F.count(F.when(real & F.col("parent_id").isNull(), 1)).alias("n_top_level"),
        F.count_distinct(F.when(real, F.col("author"))).alias("n_authors"),
    )
    shape = resolve_comment_tree(comments, paths=False).groupBy("post_id").agg(
        F.coalesce(F.max("depth"), F.lit(0)).alias("max_depth"),
        F.count(F.when(~F.col("reachable"), 1)).alias("n_unreachable"),
    )
    return sizes.join(shape, "post_id", "left").select(
        "post_id",
        "n_comments",
        "n_stubs",
        "n_top_level",
        F.coalesce(F.col("max_depth"), F.lit(0)).alias("max_depth"),
        F.coalesce(F.col("n_unreachable"), F.lit(0)).cast("long").alias("n_unreachable"),
        "n_authors",
    )


def orphan_comments(post_comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments whose parent comment was never landed, flagged by whether their post was."""
    comments = distinct_comments(post_comments, ["post_id", "parent_id"])
    ids = post_comments.select(F.col("comment_id").alias("parent_id")).distinct()
    orphans = comments.where(F.col("parent_id").isNotNull()).join(ids, "parent_id", "left_anti")
    landed = posts.select("post_id").distinct().withColumn("post_landed", F.lit(True))
    return orphans.join(landed, "post_id", "left").select(
        "comment_id", "post_id", "parent_id", F.coalesce(F.col("post_landed"), F.lit(False)).alias("post_landed")
    )
