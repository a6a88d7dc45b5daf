"""Declared schemas of the landed tables, the message model and the three layer tables.

Schemas are fixed and never inferred.  Sinks and validators are derived from these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One comment inside a post message.
COMMENT = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)
COMMENTS = T.ArrayType(COMMENT)

# The post message carried on the topic, fields in schema order.
MESSAGE_FIELDS = ("category", "title", "score", "url", "created_utc", "post_body", "comments")
MESSAGE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("post_body", T.StringType()),
        T.StructField("comments", COMMENTS),
    ]
)

# A comment as the gold layer stores it: lowercased body plus its content tokens.
GOLD_COMMENT = T.StructType(
    [
        T.StructField("score", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("body", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
    ]
)
GOLD_COMMENTS = T.ArrayType(GOLD_COMMENT)

BRONZE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("post_body", T.StringType()),
        T.StructField("comments", COMMENTS),
    ]
)

def flat(layer: T.StructType) -> T.StructType:
    """A layer as a flat store (one without nested types) holds it: comments as JSON text."""
    return T.StructType(
        [f if f.name != "comments" else T.StructField("comments", T.StringType()) for f in layer.fields]
    )


# Bronze as a flat store holds it: comments serialized to JSON text.
BRONZE_FLAT = flat(BRONZE)

SILVER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("post_body", T.StringType()),
        T.StructField("comments", COMMENTS),
        T.StructField("created", T.TimestampType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("comments", GOLD_COMMENTS),
        T.StructField("cleaned_post_body", T.StringType()),
        T.StructField("cleaned_post_body_tokens", T.ArrayType(T.StringType())),
    ]
)

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# ---- landed tables -------------------------------------------------------------------------

COMMUNITIES = T.StructType(
    [
        T.StructField("community_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("display_title", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("welcome_prefix", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("fullname", T.StringType()),
        T.StructField("community_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("edited_utc", T.DoubleType()),
        T.StructField("retrieved_at", T.TimestampType()),
    ]
)

POST_COMMENTS = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("fullname", T.StringType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("is_stub", T.BooleanType()),
        T.StructField("retrieved_at", T.TimestampType()),
    ]
)

POLL_SNAPSHOTS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("community_id", T.LongType()),
        T.StructField("listing", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("score_at_poll", T.IntegerType()),
        T.StructField("num_comments_at_poll", T.IntegerType()),
    ]
)

# The message bus envelope, as Kafka's source yields it.
TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A bronze table as an append-only stream sink stored it.
RAW_RECORDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("post_body", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

# Readers' judgements of posts (comment_id null) and comments.
SENTIMENT_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("positive", T.BooleanType()),
    ]
)

ARCHIVE_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("community_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)

LANDED = {
    "communities": COMMUNITIES,
    "posts": POSTS,
    "post_comments": POST_COMMENTS,
    "poll_snapshots": POLL_SNAPSHOTS,
    "topic_messages": TOPIC_ENVELOPE,
    "raw_records": RAW_RECORDS,
    "sentiment_labels": SENTIMENT_LABELS,
    "archive_posts": ARCHIVE_POSTS,
}
