"""Batch jobs over a folder of landed tables: each takes (spark, root) and returns a DataFrame.

These are the runnable forms of the operators, with the parameters the reports use by
default.  Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import schemas
from threadmill.operators import (
    archive,
    audience,
    community,
    influence,
    layers,
    messages,
    polls,
    posts,
    quality,
    records,
    sentiment,
    threads,
    tokens,
    topics,
)
from threadmill.plans import extract, refine
from threadmill.session import scratch_dir
from threadmill.sources.keyed import register_keyed_store
from threadmill.sources.landed import ForumTables
from threadmill.sources.sinks import append_batch, append_batches, read_table, write_topic_records
from threadmill.sources.versioned import VersionedTable
from threadmill.streaming.layers import STORE_TABLES


def _t(spark: SparkSession, root: str) -> ForumTables:
    return ForumTables(spark, root)




# ---- messages and layers ---------------------------------------------------------------------


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers.bronze_layer(_t(spark, root).topic_messages)


def silver(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return layers.silver_layer(layers.bronze_layer(t.topic_messages), t.communities)


def gold(spark: SparkSession, root: str) -> DataFrame:
    return layers.gold_layer(silver(spark, root))


def content_words(spark: SparkSession, root: str) -> DataFrame:
    """For each post message, which content words does it use (tokens joined by spaces)."""
    g = gold(spark, root)
    return g.select("id", "category", "title", "score", F.array_join("cleaned_post_body_tokens", " ").alias("words"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode_messages(_t(spark, root).topic_messages)


def assign_row_id(spark: SparkSession, root: str) -> DataFrame:
    recs = messages.distinct_records(_t(spark, root).topic_messages, ())
    return messages.assign_row_id(recs).select("topic", "partition", "offset", "id")


def comments_to_json(spark: SparkSession, root: str) -> DataFrame:
    return bronze(spark, root).select("id", layers.comments_to_json(F.col("comments")).alias("comments_json"))


def drop_boilerplate_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    b = layers.bronze_layer(t.topic_messages)
    inline = layers.welcome_prefixes(t.communities)
    if inline is None:
        return layers.drop_boilerplate_by_join(b, t.communities.where("welcome_prefix is not null")).select("id", "comments")
    return b.select("id", layers.drop_boilerplate(F.col("comments"), inline).alias("comments"))


def strip_comment_links(spark: SparkSession, root: str) -> DataFrame:
    return bronze(spark, root).select("id", layers.strip_comment_links(F.col("comments")).alias("comments"))


def normalize_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return bronze(spark, root).select("id", layers.normalize_timestamp(F.col("created_utc")).alias("created"))


def lowercase_body(spark: SparkSession, root: str) -> DataFrame:
    return bronze(spark, root).select("id", layers.lowercase_body(F.col("post_body")).alias("cleaned_post_body"))


def tokenize_body(spark: SparkSession, root: str) -> DataFrame:
    body = layers.lowercase_body(F.col("post_body"))
    return bronze(spark, root).select("id", layers.tokenize_body(body).alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    tokens = layers.tokenize_body(layers.lowercase_body(F.col("post_body")))
    return bronze(spark, root).select("id", layers.remove_stop_words(tokens).alias("cleaned_post_body_tokens"))


def lowercase_comments(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root).select("id", layers.lowercase_comments(F.col("comments")).alias("comments"))


def tokenize_comments(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root).select("id", layers.tokenize_comments(F.col("comments")).alias("comments"))


def project_gold(spark: SparkSession, root: str) -> DataFrame:
    s = silver(spark, root)
    body = layers.lowercase_body(F.col("post_body"))
    prepared = s.select(
        "*",
        body.alias("cleaned_post_body"),
        layers.remove_stop_words(layers.tokenize_body(body)).alias("cleaned_post_body_tokens"),
        layers.tokenize_body(body).alias("tokens"),
    ).withColumn("comments", layers.tokenize_comments(F.col("comments")))
    return layers.project_gold(prepared)


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.validation_report(_t(spark, root).topic_messages)


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.encode_messages(_t(spark, root).topic_messages)


def malformed_message_rows(spark: SparkSession, root: str) -> DataFrame:
    return messages.malformed_message_rows(_t(spark, root).topic_messages)


def message_reject_report(spark: SparkSession, root: str) -> DataFrame:
    return messages.message_reject_report(_t(spark, root).topic_messages)


def repeated_observations(spark: SparkSession, root: str) -> DataFrame:
    return messages.repeated_observations(_t(spark, root).topic_messages)


def gold_comment_tokens_flat(spark: SparkSession, root: str) -> DataFrame:
    return tokens.gold_comment_tokens_flat(gold(spark, root))


def refine_all_layers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    paths = refine.refine_topic(spark, t.topic_messages, t.communities, scratch_dir(spark, "refine"))
    return refine.layer_presence(spark, paths)


def refine_stored_bronze(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return refine.refine_stored_bronze(spark, t.raw_records, t.communities, scratch_dir(spark, "stored"))


# ---- stored bronze records -------------------------------------------------------------------


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    return records.upsert_by_key(_t(spark, root).raw_records, ["id"], "batch_id")


def _stored_bronze(spark: SparkSession, root: str) -> VersionedTable:
    """The stored bronze rows laid out as a table with versions, a folder for each batch."""
    table = VersionedTable(spark, scratch_dir(spark, "bronze-table"))
    table.append(_t(spark, root).raw_records)
    return table


def compact_layer_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored bronze table after its batches were rewritten as one row per id."""
    table = _stored_bronze(spark, root)
    table.compact()
    return table.read()


def evolve_bronze_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored bronze table after the post model gained ``flair`` and the topic was added to it."""
    table = _stored_bronze(spark, root)
    refine.add_model_field(table, _t(spark, root).topic_messages, "flair", "string")
    return table.read_resolved().select(*schemas.BRONZE_FLAT.names, "flair")


def store_layers_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The three layer tables read back from a keyed store."""
    t, address = _t(spark, root), scratch_dir(spark, "keyed")
    register_keyed_store(spark)
    refine.declare_layer_tables(address, "forum", STORE_TABLES)
    options = {"path": address, "keyspace": "forum"}
    refine.store_layers(t.topic_messages, t.communities, "keyed_store", options, STORE_TABLES)
    stored = [
        spark.read.format("keyed_store").options(**options, table=table).load().withColumn("layer", F.lit(layer))
        for layer, table in STORE_TABLES.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored)
    return rows.select(
        "layer", "id", "category", "title", "score", "url", "created_utc", "created", "post_body", "comments",
        "cleaned_post_body", "cleaned_post_body_tokens",
    )


def bronze_rewrite_diffs(spark: SparkSession, root: str) -> DataFrame:
    return records.bronze_rewrite_diffs(_t(spark, root).raw_records)


def comments_from_json(spark: SparkSession, root: str) -> DataFrame:
    return records.parse_stored_comments(_t(spark, root).raw_records)


def conform_layer(spark: SparkSession, root: str) -> DataFrame:
    return records.conform_layer(_t(spark, root).raw_records, schemas.BRONZE_FLAT)


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """Append topic records to a table one batch per topic partition, then rewrite batch 0."""
    recs = _t(spark, root).topic_messages.select("topic", "partition", "offset", "value", "timestamp")
    path = scratch_dir(spark, "append")
    append_batches(recs.withColumn("batch_id", F.col("partition").cast("long")), path)
    append_batch(recs.where(F.col("partition") == 0), path, 0)
    columns = ["batch_id", *recs.columns]
    return read_table(spark, path, schema=recs.withColumn("batch_id", F.lit(0).cast("long")).schema).select(*columns)


# ---- posts, listings and extraction ----------------------------------------------------------


def scan_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the English-language communities."""
    t = _t(spark, root)
    return posts.scan_posts(t.posts, t.communities, t.communities.where(F.col("lang") == "en").select("name"))


def latest_post_versions(spark: SparkSession, root: str) -> DataFrame:
    p = posts.latest_post_versions(_t(spark, root).posts)
    return p.select(
        "post_id", "retrieved_at", "score", "num_comments", "selftext", "edited_utc", "n_retrievals", "first_retrieved_at"
    )


def listing_new(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    new = posts.listing_new(posts.latest_posts(t.posts, ["community_id", "created_utc"]), t.communities, 5)
    return new.select("community_id", F.col("rank").cast("int").alias("rank"), "post_id", "category", "created_utc")


def listing_hot(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    hot = posts.listing_hot(posts.latest_posts(t.posts, ["community_id", "score"]), t.communities, 5)
    return hot.select("community_id", F.col("rank").cast("int").alias("rank"), "post_id", "category", "score")


def listing_union(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    latest = posts.latest_posts(t.posts, ["community_id", "created_utc", "score"])
    u = posts.listing_union(posts.listing_new(latest, t.communities, 5), posts.listing_hot(latest, t.communities, 5))
    return u.select("community_id", "seq", "category", F.col("rank").cast("int").alias("rank"), "post_id")


def project_posts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["title", "score", "url", "created_utc", "selftext"]
    return posts.project_posts(posts.latest_posts(_t(spark, root).posts, cols), "new")


def extract_listing_messages(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    out = extract.extract_listing_messages(t.posts, t.post_comments, t.communities, 5)
    return extract.valid_messages(out).withColumn("rank", F.col("rank").cast("int"))


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish the listing messages to an envelope folder and read the records back."""
    path = scratch_dir(spark, "published")
    write_topic_records(extract_listing_messages(spark, root).select("value"), "forum-posts", "parquet", path)
    return read_table(spark, path).select("key", "value", "topic", "partition", "offset")


# ---- comment threads -------------------------------------------------------------------------


def drop_comment_stubs(spark: SparkSession, root: str) -> DataFrame:
    c = threads.drop_comment_stubs(_t(spark, root).post_comments)
    return c.select("comment_id", "post_id", "parent_id", "position", "author", "body", "score", "created_utc")


def drop_authorless_comments(spark: SparkSession, root: str) -> DataFrame:
    c = threads.drop_authorless_comments(_t(spark, root).post_comments)
    return c.select("comment_id", "post_id", "author", "body", "score", "created_utc")


def drop_bot_comments(spark: SparkSession, root: str) -> DataFrame:
    c = threads.drop_bot_comments(_t(spark, root).post_comments)
    return c.select("comment_id", "post_id", "author", "body")


def flatten_comment_tree(spark: SparkSession, root: str) -> DataFrame:
    return threads.flatten_comment_tree(_t(spark, root).post_comments)


def nest_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    ids = t.posts.select("post_id").distinct()
    kept = threads.kept_thread_comments(t.post_comments.join(ids, "post_id", "left_semi"))
    return threads.nest_comments(ids, kept)


def thread_stats_per_post(spark: SparkSession, root: str) -> DataFrame:
    return threads.thread_stats_per_post(_t(spark, root).post_comments)


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return threads.orphan_comments(t.post_comments, t.posts)


# ---- community reports -----------------------------------------------------------------------


def community_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.community_activity_daily(t.posts, t.post_comments)


def bot_comment_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.bot_comment_share(t.posts, t.post_comments)


def boilerplate_comment_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.boilerplate_comment_share(t.communities, t.posts, t.post_comments)


def deleted_content_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.deleted_content_rate(t.posts, t.post_comments)


def top_posts_per_community_day(spark: SparkSession, root: str) -> DataFrame:
    return community.top_posts_per_community_day(_t(spark, root).posts)


def hourly_posting_profile(spark: SparkSession, root: str) -> DataFrame:
    return community.hourly_posting_profile(_t(spark, root).posts)


def comment_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.comment_score_histogram(t.posts, t.post_comments)


def reply_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.reply_latency_quantiles(t.posts, t.post_comments)


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.approx_distinct_authors(t.posts, t.post_comments)


def reported_vs_landed_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.reported_vs_landed_comments(t.posts, t.post_comments)


def link_hosts_in_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return community.link_hosts_in_comments(t.posts, t.post_comments)


# ---- words -----------------------------------------------------------------------------------


def token_frequencies_by_community(spark: SparkSession, root: str) -> DataFrame:
    return tokens.token_frequencies_by_community(_t(spark, root).posts)


def term_document_counts(spark: SparkSession, root: str) -> DataFrame:
    return tokens.term_document_counts(_t(spark, root).posts)


def tfidf_post_terms(spark: SparkSession, root: str) -> DataFrame:
    return tokens.tfidf_post_terms(_t(spark, root).posts)


def topic_model_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return tokens.topic_model_vocabulary(_t(spark, root).posts, 5)


def top_tokens_per_community_week(spark: SparkSession, root: str) -> DataFrame:
    return tokens.top_tokens_per_community_week(_t(spark, root).posts, 10)


def comment_token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tokens.comment_token_frequencies(t.post_comments, t.communities)


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tokens.approx_top_tokens(t.post_comments, t.communities, 100)


def unicode_token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return tokens.unicode_token_frequencies(_t(spark, root).posts)


# ---- listing polls ---------------------------------------------------------------------------


def current_hot_listing(spark: SparkSession, root: str) -> DataFrame:
    return polls.current_hot_listing(_t(spark, root).poll_snapshots, 5)


def post_listing_history(spark: SparkSession, root: str) -> DataFrame:
    return polls.post_listing_history(_t(spark, root).poll_snapshots)


def listing_churn_between_polls(spark: SparkSession, root: str) -> DataFrame:
    return polls.listing_churn_between_polls(_t(spark, root).poll_snapshots)


# ---- topic model -----------------------------------------------------------------------------


def topic_model_gold_tokens(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_model_gold_tokens(_t(spark, root).posts, k=10, n_words=10)


# ---- archive and monitoring -------------------------------------------------------------------


def refine_archive(spark: SparkSession, root: str) -> DataFrame:
    t, path = _t(spark, root), scratch_dir(spark, "archive")
    archive.write_archive(archive.archive_texts(t.posts, t.post_comments, t.communities), path)
    return read_table(spark, path)


def layer_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.layer_quality_daily(t.topic_messages, t.communities)


def listing_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return extract.polled_message_rejects(t.poll_snapshots, t.posts, t.post_comments, 5)


def community_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audience.community_overlap(t.posts, t.post_comments)


def coordinated_commenters(spark: SparkSession, root: str) -> DataFrame:
    return audience.coordinated_commenters(_t(spark, root).post_comments)


# ---- sentiment and influence -----------------------------------------------------------------


def post_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    scores = sentiment.forum_sentiment(t.posts, t.post_comments, t.sentiment_labels)
    return scores.select("post_id", "comment_id", "score")


def community_sentiment_weekly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sentiment.community_sentiment_weekly(t.posts, sentiment.forum_sentiment(t.posts, t.post_comments, t.sentiment_labels))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return influence.author_influence(*influence.author_replies(t.posts, t.post_comments))


def topic_sentiment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """What does each community write about from month to month, and how positively?

    The topics are learned from the archive's own posts; the sentiment model is that of the forum.
    """
    t, k = _t(spark, root), 10
    docs = topics.archive_documents(t.archive_posts)
    mixed = topics.fit_topic_model(docs, k=k).mixtures(docs)
    texts = mixed.withColumn("text", sentiment.post_text(F.col("title"), F.col("selftext")))
    scored = sentiment.with_sentiment(texts, sentiment.forum_model(t.posts, t.post_comments, t.sentiment_labels))
    return topics.topic_sentiment_monthly(scored, k)
