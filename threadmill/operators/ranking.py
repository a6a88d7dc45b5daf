"""Row numbers over a total order without gathering a large group into one task.

``Window.partitionBy(g).orderBy(o)`` sorts each group inside one task, so a hot group (one
thread holding a tenth of all comments, one community holding a third of all posts) becomes
one straggler.  ``row_number_within`` measures the largest group first and uses the window
only below a fixed bound.  Beyond it the rows are range-partitioned on (group, order): a hot
group spreads over many tasks, each task numbers its rows locally, and a per-partition
offset table (one row per partition, so its size is bounded by the partition count) turns
local numbers into global ones.  A group's numbers start at its least global number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import cut_lineage


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """Number all rows 1..N in ``order``, which must be a total order (a unique key last)."""
    placed = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    # Pin the partition layout so that offsets and local numbers come from the same run.
    placed = cut_lineage(placed)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return placed.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_start") + local + 1).alias(name)
    )


# Groups of at most this many rows are numbered by a plain window (one sort per group in one
# task); when the largest group is bigger, the numbering is spread over range partitions.
WINDOW_GROUP_LIMIT = 1_000_000


def row_number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "row_number",
    window_group_limit: int = WINDOW_GROUP_LIMIT,
) -> DataFrame:
    """Number rows 1..n within each group in ``order`` (a total order within the group).

    The size of the largest group is measured first: up to ``window_group_limit`` rows a
    window function numbers each group; beyond it no group is gathered into one task.
    """
    largest = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    if largest <= window_group_limit:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    numbered = global_row_number(df, [*group, *order], "_global")
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_first"))
    return numbered.join(starts, list(group)).select(
        *[F.col(c) for c in df.columns], (F.col("_global") - F.col("_first") + 1).alias(name)
    )


def top_n_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Spark plans ``row_number() <= n`` as a partial top-n before the shuffle, so each group
    sends at most ``n`` rows per map task, however large the group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
