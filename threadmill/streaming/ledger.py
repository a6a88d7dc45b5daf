"""Which topic records a stream has stored already, as ranges of offsets.

A record delivered again in a later micro-batch must add no row.  Looking each record up in the
stored tables would read them whole in every micro-batch.  A topic's offsets are handed out in
order, so what is stored is nearly one range per partition: after each micro-batch the merged
ranges are written under its number, and the next one drops the records that they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.operators.messages import RECORD_KEY
from threadmill.session import path_exists
from threadmill.sources.sinks import append_batch, read_table

RANGES = "topic string, partition int, first long, last long"
# Offsets are looked up in blocks of 2 ** BLOCK_BITS, so that the lookup is an equi-join.
BLOCK_BITS = 20
TOPIC_PARTITION = RECORD_KEY[:2]


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges of consecutive ones, none longer than a block."""
    keys = records.select(*RECORD_KEY).distinct().withColumn("_block", F.shiftright("offset", BLOCK_BITS))
    within = Window.partitionBy(*TOPIC_PARTITION, "_block").orderBy("offset")
    runs = keys.withColumn("_run", F.col("offset") - F.row_number().over(within))
    ranges = runs.groupBy(*TOPIC_PARTITION, "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return ranges.drop("_block", "_run")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch become one."""
    ordered = Window.partitionBy(*TOPIC_PARTITION).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    numbered = ranges.withColumn("_apart", apart).withColumn("_island", F.sum("_apart").over(ordered))
    merged = numbered.groupBy(*TOPIC_PARTITION, "_island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.drop("_island")


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset lies in none of the ranges."""
    spans = records.groupBy(*TOPIC_PARTITION).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    block = lambda offset: F.shiftright(offset, BLOCK_BITS)
    touched = (
        ranges.join(spans, TOPIC_PARTITION)
        .where((F.col("last") >= F.col("_low")) & (F.col("first") <= F.col("_high")))
        .select(
            F.col("topic").alias("_topic"),
            F.col("partition").alias("_partition"),
            "first",
            "last",
            F.explode(F.sequence(block(F.greatest("first", "_low")), block(F.least("last", "_high")))).alias("_block"),
        )
    )
    held = (
        (F.col("topic") == F.col("_topic"))
        & (F.col("partition") == F.col("_partition"))
        & (block(F.col("offset")) == F.col("_block"))
        & F.col("offset").between(F.col("first"), F.col("last"))
    )
    return records.join(touched, held, "left_anti")


class OffsetLedger:
    """The stored ranges after each micro-batch, kept in one table.

    A micro-batch is always compared with the ranges before it, so that a replayed one finds the
    same new records as its first run.
    """

    def __init__(self, path: str):
        self.path = path

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The ranges stored by the micro-batches before this one; None when there were none."""
        if not path_exists(spark, self.path):
            return None
        earlier = read_table(spark, self.path, schema=f"{RANGES}, batch_id long").where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        return None if last is None else earlier.where(F.col("batch_id") == last).drop("batch_id")

    def store(self, records: DataFrame, before: DataFrame | None, batch_id: int) -> None:
        """Write the ranges that hold once ``records`` are stored."""
        ranges = offset_ranges(records)
        ranges = ranges if before is None else ranges.unionByName(before)
        append_batch(merge_ranges(ranges).coalesce(1), self.path, batch_id)
