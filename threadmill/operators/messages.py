"""Topic records: decoding, ids, validation and encoding of post messages.

All functions take and return DataFrames in the bus's envelope (``key, value, topic,
partition, offset, timestamp``) or derived from it, and work on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions import message_json as mj
from threadmill.functions.ids import record_id
from threadmill.schemas import MESSAGE_FIELDS

RECORD_KEY = ["topic", "partition", "offset"]


def value_text(value):
    """The binary value as UTF-8 text; invalid byte sequences become replacement characters."""
    return F.make_valid_utf8(value.cast("string"))


def distinct_records(topic: DataFrame, columns: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per (topic, partition, offset) with ``columns``: a record delivered twice
    counts once.

    A repeated delivery is an exact copy of the first, so a hash ``distinct`` over the
    needed columns removes it (a sort-based first-row aggregation would sort every record).
    """
    return topic.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]).distinct()


def assign_row_id(records: DataFrame) -> DataFrame:
    """Add ``id``, derived from the record's topic position (stable across layers and runs)."""
    return records.withColumn("id", record_id(F.col("topic"), F.col("partition"), F.col("offset")))


def with_parsed_value(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add ``value_text``, and ``_v``, its message fields (null when it is no JSON object)."""
    return mj.with_message(records.withColumn("value_text", value_text(F.col("value"))), "value_text", extra=extra)


def decode_messages(
    records: DataFrame, keep: list[str] | None = None, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Lift the seven message fields out of each record's value, leniently.

    Bad input gives nulls and the row stays.  ``keep`` lists envelope columns to carry along
    (default: partition and offset); ``extra`` maps further optional keys to their types.
    """
    keep = ["partition", "offset"] if keep is None else keep
    parsed = with_parsed_value(records, tuple(extra or ()))
    return parsed.select(*keep, *mj.decode_fields(F.col("_v"), extra))


def validate_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Check each record against the post model.

    Adds ``valid``, ``failed_field``, ``reason`` (null when valid) and ``message``, the
    normalized post struct of a valid record.  Valid plus rejected rows equal the input.
    """
    keep = list(records.columns) if keep is None else keep
    texts = records.select(*keep, value_text(F.col("value")).alias("value_text"))
    checked = mj.with_validation(texts, "value_text")
    return checked.select(
        *keep,
        "value_text",
        F.col("_check.valid").alias("valid"),
        F.col("_check.failed_field").alias("failed_field"),
        F.col("_check.reason").alias("reason"),
        F.col("_check.message").alias("message"),
    )


def validation_report(records: DataFrame) -> DataFrame:
    """Per distinct record: validity, reason, normalized score and comment count."""
    checked = validate_messages(distinct_records(records), keep=["partition", "offset"])
    return checked.select(
        "partition",
        "offset",
        "valid",
        "reason",
        F.col("message.score").alias("score"),
        F.size("message.comments").alias("n_comments"),
    ).withColumn("n_comments", F.when(F.col("valid"), F.col("n_comments")).cast("int"))


def encode_message(message) -> "F.Column":
    """One post struct as a JSON object, keys in schema order (null fields omitted)."""
    def comment(c):
        return F.struct(c["body"].alias("body"), c["score"].alias("score"), c["created_utc"].alias("created_utc"))

    ordered = F.struct(
        *[message[n].alias(n) for n in MESSAGE_FIELDS if n != "comments"],
        F.transform(message["comments"], comment).alias("comments"),
    )
    return F.to_json(ordered)


def encode_messages(records: DataFrame) -> DataFrame:
    """The valid records re-serialized with normalized values, one per (partition, offset)."""
    checked = validate_messages(distinct_records(records), keep=["partition", "offset"])
    return checked.where("valid").select("partition", "offset", encode_message(F.col("message")).alias("value"))


def malformed_message_rows(records: DataFrame) -> DataFrame:
    """Records whose value is null, empty, not JSON or not a JSON object, with their layer id."""
    parsed = with_parsed_value(assign_row_id(distinct_records(records)))
    return parsed.where(F.col("_v").isNull()).select("partition", "offset", "id", "value_text")


def message_reject_report(records: DataFrame) -> DataFrame:
    """Rejected records counted per partition and first failing field."""
    checked = validate_messages(distinct_records(records), keep=["partition", "offset"])
    return (
        checked.where(~F.col("valid"))
        .groupBy("partition", F.col("failed_field"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def repeated_observations(records: DataFrame) -> DataFrame:
    """Records observing the same post (url, created_utc), with how its score moved."""
    decoded = decode_messages(distinct_records(records, ("value", "timestamp")), keep=["timestamp"])
    obs = decoded.where(F.col("url").isNotNull() & F.col("created_utc").isNotNull())
    return obs.groupBy("url", "created_utc").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("category") == "new", 1)).alias("n_new"),
        F.count(F.when(F.col("category") == "hot", 1)).alias("n_hot"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )

