"""Stored layer tables written in batches: key resolution, rewrites and conformance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.operators.layers import comments_from_json


def upsert_by_key(table: DataFrame, key: Sequence[str] = ("id",), order: str = "batch_id") -> DataFrame:
    """One row per key: the row with the greatest ``order``, all columns copied, nulls too.

    A hash aggregation keeps only the winning row per key and task before the shuffle.
    """
    key = list(key)
    rest = [c for c in table.columns if c not in key]
    win = table.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return win.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def bronze_rewrite_diffs(raw: DataFrame) -> DataFrame:
    """For ids written in several batches: how the last write differs from the first."""
    rows = raw.dropDuplicates(["id", "batch_id"])
    payload = F.struct("created_utc", "comments")
    per_id = rows.groupBy("id").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("n_batches"),
        F.min_by(payload, F.col("batch_id")).alias("_first"),
        F.max_by(payload, F.col("batch_id")).alias("_last"),
    )
    return per_id.where(F.col("n_batches") >= 2).select(
        "id",
        "first_batch",
        "last_batch",
        "n_batches",
        (F.col("_last.created_utc") - F.col("_first.created_utc")).alias("created_shift"),
        (~F.col("_last.comments").eqNullSafe(F.col("_first.comments"))).alias("comments_changed"),
    )


def parse_stored_comments(raw: DataFrame) -> DataFrame:
    """One row per (id, batch_id) with its comment JSON parsed back into structs."""
    return raw.dropDuplicates(["id", "batch_id"]).select(
        "id", "batch_id", comments_from_json(F.col("comments")).alias("comments")
    )


def conform_layer(df: DataFrame, layer: T.StructType) -> DataFrame:
    """Fit rows to a layer table: columns matched by name regardless of case, extras dropped.

    Fails when a layer column has no match; it never fills a missing column with nulls.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    missing = [f.name for f in layer.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks layer column(s) {missing}; has {df.columns}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in layer.fields])
