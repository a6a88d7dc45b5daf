"""Daily figures of the refinement: what arrived on the topic and what each layer kept or lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.time import utc_day
from threadmill.operators.layers import bronze_layer, gold_layer, silver_layer
from threadmill.operators.messages import distinct_records, validate_messages


def _length(items: Column) -> Column:
    return F.coalesce(F.size(F.when(items.isNotNull(), items)), F.lit(0)).cast("long")


def _sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def layer_quality_daily(topic: DataFrame, communities: DataFrame) -> DataFrame:
    """One row per UTC day of producer time from the first to the last; a day without records has zeros."""
    day = utc_day(F.unix_seconds("timestamp")).alias("day")
    delivered = topic.groupBy(day).agg(F.count(F.lit(1)).alias("_delivered"))
    records = distinct_records(topic, ("value", "timestamp"))
    checked = validate_messages(records, keep=["timestamp"])
    judged = checked.groupBy(day).agg(F.count(F.lit(1)).alias("n_records"), F.count(F.when(~F.col("valid"), 1)).alias("n_rejected"))
    # Each layer passes on the figures of the one before it, so the records are decoded once.
    bronze = bronze_layer(records, deduplicate=False, carry=["timestamp"])
    silver = silver_layer(
        bronze.withColumn("_bronze", _length(F.col("comments"))), communities, carry=["timestamp", "_bronze"]
    )
    gold = gold_layer(
        silver.withColumn("_silver", _length(F.col("comments"))), carry=["timestamp", "_bronze", "_silver"]
    )
    words = F.aggregate(F.coalesce("comments", F.array()), F.lit(0).cast("long"), lambda n, c: n + _length(c["tokens"]))
    sizes = gold.select(day, "_bronze", "_silver", _length(F.col("cleaned_post_body_tokens")).alias("_post"), words.alias("_words"))
    kept = sizes.groupBy("day").agg(
        _sum(F.col("_bronze")).alias("n_comments_bronze"),
        _sum(F.col("_silver")).alias("n_comments_silver"),
        _sum(F.col("_post")).alias("n_post_tokens"),
        _sum(F.col("_words")).alias("n_comment_tokens"),
        F.count(F.when(F.col("_post") + F.col("_words") == 0, 1)).alias("n_without_words"),
    )
    span = delivered.agg(F.min("day").alias("_first"), F.max("day").alias("_last")).where("_first is not null")
    days = span.select(F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias("day"))
    rows = days.join(delivered, "day", "left").join(judged, "day", "left").join(kept, "day", "left")
    counts = ["n_records", "n_redelivered", "n_rejected", "n_comments_bronze", "n_comments_silver", "n_post_tokens",
              "n_comment_tokens", "n_without_words"]
    rows = rows.withColumn("n_redelivered", F.col("_delivered") - F.col("n_records"))
    return rows.select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
