"""Table sinks: idempotent batch appends, key-resolved reads and topic publishing.

Sinks are a format name plus options, so the parquet default, a Cassandra table or a Kafka
topic differ only in configuration.  File tables hold a ``batch_id`` partition column: a
rewrite of the same batch replaces that partition (dynamic partition overwrite) instead of
adding rows, which makes ``foreachBatch`` replays harmless.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.operators.ranking import row_number_within
from threadmill.operators.records import upsert_by_key
from threadmill.session import path_exists

FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro", "text"}


def append_batch(
    df: DataFrame,
    path: str | None,
    batch_id: int,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Append one batch to a table; writing the same ``batch_id`` again replaces it.

    For file formats the table is partitioned by ``batch_id`` and only that partition is
    overwritten.  Other formats (such as a Cassandra table keyed by id) upsert natively: they
    get a plain append of the batch's own columns, which are those that their tables declare.
    """
    options = dict(options or {})
    if fmt in FILE_FORMATS:
        append_batches(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, fmt, options)
    else:
        writer = df.write.format(fmt).options(**options).mode("append")
        if path:
            writer.save(path)
        else:
            writer.save()


def append_batches(df: DataFrame, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Write all batches of ``df``, told apart by ``batch_id``, in one job; each replaces an earlier write of it."""
    writer = df.write.format(fmt).options(**dict(options or {})).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy("batch_id").save(path)


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a table; pass ``schema`` for a batch table that may hold no rows (and so no files)."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_resolved(
    spark: SparkSession,
    path: str,
    key: str | list[str] = "id",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """A batch-appended table read as one row per key, the latest batch winning."""
    table = read_table(spark, path, fmt, options, schema)
    return upsert_by_key(table, [key] if isinstance(key, str) else key, "batch_id")


def compact_resolved(
    spark: SparkSession,
    path: str,
    out_path: str,
    key: str | list[str] = "id",
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Write a batch-appended table's key-resolved rows as a new table, and read it back.

    A long-lived layer table gains one partition per micro-batch, and every read resolves
    keys across all of them; a compacted copy is read without that aggregation.  The input
    table is left as it is.
    """
    read_resolved(spark, path, key, fmt, schema=schema).write.format(fmt).save(out_path)
    return spark.read.format(fmt).load(out_path)


def write_topic_records(
    values: DataFrame,
    topic: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    partitions: int = 3,
) -> None:
    """Publish each row's ``value`` (JSON text) as one keyless record, flushed once per run.

    With ``fmt="kafka"`` the broker assigns partition and offset (pass
    ``kafka.bootstrap.servers`` in ``options``).  Offline, the records are appended to a
    folder in the bus's envelope: the partition is a hash of the value, and offsets rise from the
    folder's greatest one on, with gaps, so that no message is sorted or moved to be numbered.
    """
    options = dict(options or {})
    payload = values.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))
    if fmt == "kafka":
        payload.write.format("kafka").options(**options).option("topic", topic).save()
        return
    spark = values.sparkSession
    records = payload.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + _next_offset(spark, path, fmt)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.format(fmt).options(**options).mode("append").save(path)


def write_topic_batch(
    values: DataFrame,
    topic: str,
    batch_id: int,
    order: list[str],
    fmt: str = "parquet",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    partitions: int = 3,
) -> None:
    """Publish one micro-batch of ``value`` rows as keyless records, replay-safe offline.

    With Kafka the records are sent (the bus assigns positions).  Offline, records go to the
    ``batch_id`` partition of an envelope folder, replacing an earlier write of the same
    batch; offsets are ``batch_id * 2**32`` plus the record's number in ``order``, which must
    tell all records apart, so a rewrite yields the same (partition, offset) pairs.  Only the
    ``order`` columns are sorted, not the messages.
    """
    options = dict(options or {})
    payload = values.select(*order, F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))
    if fmt == "kafka":
        payload.select("key", "value").write.format("kafka").options(**options).option("topic", topic).save()
        return
    placed = values.select(*order, F.pmod(F.xxhash64(*order), F.lit(partitions)).cast("int").alias("partition"))
    ranked = row_number_within(placed, ["partition"], order, "_n")
    records = payload.join(ranked, order).select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.lit(batch_id).cast("long") * (2**32) + F.col("_n") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    append_batch(records, path, batch_id, fmt, options)


def _next_offset(spark: SparkSession, path: str, fmt: str) -> int:
    """The first offset above all of an envelope folder."""
    if not path_exists(spark, path):
        return 0
    last = spark.read.format(fmt).load(path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1
