"""Sentiment of posts and comments, learned from readers' judgements of some of them.

A text is represented by the distinct words it holds, in any script and with stop words, links
left out.  A logistic regression gives each word a weight; its probability that a reader finds
the text positive is the score.  Judgements are taken as they are: a text judged twice counts
twice, so readers who disagree pull its score to the middle, and regularization keeps single
mistaken judgements from deciding about a word.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as tx
from threadmill.functions.time import utc_week_start
from threadmill.operators.posts import latest_posts
from threadmill.operators.threads import distinct_comments
from threadmill.session import scratch_dir

# Words share this many weights; a model takes 2 MB in every executor.
WEIGHTS = 1 << 18
REGULARIZATION = 1e-3


def post_text(title: Column, body: Column) -> Column:
    """The text of a post that is judged and scored: its title and its body."""
    return F.concat_ws("\n", F.coalesce(title, F.lit("")), F.coalesce(body, F.lit("")))


def forum_texts(posts: DataFrame, post_comments: DataFrame) -> DataFrame:
    """Every post (latest retrieval) and every comment as ``post_id, comment_id, created_utc, text``.

    ``comment_id`` is null for a post; a comment without a body has an empty text.
    """
    latest = latest_posts(posts, ["title", "selftext", "created_utc"])
    own = latest.select(
        "post_id",
        F.lit(None).cast("long").alias("comment_id"),
        "created_utc",
        post_text(F.col("title"), F.col("selftext")).alias("text"),
    )
    comments = distinct_comments(post_comments, ["post_id", "created_utc", "body", "is_stub"]).where(~F.col("is_stub"))
    return own.unionByName(
        comments.select("post_id", "comment_id", "created_utc", F.coalesce("body", F.lit("")).alias("text"))
    )


def with_words(texts: DataFrame) -> DataFrame:
    """Add ``words``, the lowercased words of ``text`` without its links."""
    return texts.withColumn("words", tx.word_tokens(tx.strip_links(tx.lowercase(F.col("text"))), tx.UNICODE_WORD))


def judged_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The judged texts, one row per judgement, with its ``positive``; each text is found by its ids."""
    key = F.coalesce("comment_id", F.lit(-1))
    judged = labels.select(F.col("post_id").alias("_post"), key.alias("_comment"), "positive")
    return texts.join(judged, (F.col("post_id") == F.col("_post")) & (key == F.col("_comment"))).drop("_post", "_comment")


def train_sentiment(judged: DataFrame) -> PipelineModel:
    """Learn word weights from rows of ``text`` and ``positive``.

    The model is stored and read back: a freshly fitted one refers to the session that trained it
    and would take that along into every task.
    """
    rows = with_words(judged).select("words", F.col("positive").cast("double").alias("label"))
    fitted = Pipeline(
        stages=[
            HashingTF(numFeatures=WEIGHTS, binary=True, inputCol="words", outputCol="features"),
            LogisticRegression(regParam=REGULARIZATION, standardization=False, maxIter=100),
        ]
    ).fit(rows)
    path = scratch_dir(judged.sparkSession, "sentiment-model")
    fitted.save(path)
    return PipelineModel.load(path)


def with_sentiment(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, 0 (negative) to 1 (positive), for every text.

    A text without any known word gets the score that an average text has.
    """
    scored = model.transform(with_words(texts))
    return scored.select(*texts.columns, vector_to_array("probability")[1].alias("score"))


def forum_sentiment(posts: DataFrame, post_comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all posts and comments: ``post_id, comment_id, created_utc, score``."""
    return with_sentiment(forum_texts(posts, post_comments), forum_model(posts, post_comments, labels)).drop("text")


def forum_model(posts: DataFrame, post_comments: DataFrame, labels: DataFrame) -> PipelineModel:
    """The model learned from all judged posts and comments."""
    return train_sentiment(judged_texts(forum_texts(posts, post_comments), labels))


def message_sentiment(silver: DataFrame, model: PipelineModel) -> DataFrame:
    """Scores of silver rows: ``id, category, post_score, n_comments, comments_score``.

    ``comments_score`` is the mean over the row's comments, null when it has none.  A row without
    any content comes from a message that holds no post: it stays, with null scores.
    """
    fields = [name for name in silver.columns if name not in ("id", "batch_id")]
    holds_post = F.coalesce(*[F.when(F.col(name).isNotNull(), True) for name in fields], F.lit(False))
    text_of = lambda is_post, text: F.struct(is_post.alias("is_post"), text.alias("text"))
    own = F.array(text_of(F.lit(True), post_text(F.col("title"), F.col("post_body"))))
    comments = F.transform("comments", lambda c: text_of(F.lit(False), F.coalesce(c["body"], F.lit(""))))
    texts = silver.select(
        "id", "category", holds_post.alias("holds_post"), F.inline(F.concat(own, F.coalesce(comments, F.array_remove(own, own[0]))))
    )
    post, comment = F.col("is_post") & F.col("holds_post"), ~F.col("is_post")
    return (
        with_sentiment(texts, model)
        .groupBy("id", "category")
        .agg(
            F.max(F.when(post, F.col("score"))).alias("post_score"),
            F.count(F.when(comment, F.col("score"))).alias("n_comments"),
            F.avg(F.when(comment, F.col("score"))).alias("comments_score"),
        )
    )


def community_sentiment_weekly(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per community and week of writing: the number of posts and comments and their mean score."""
    owners = latest_posts(posts, ["community_id"]).select("post_id", "community_id")
    week = utc_week_start(F.col("created_utc"))
    dated = scores.withColumn("week_start", week).where(F.col("week_start").isNotNull() & F.col("score").isNotNull())
    return dated.join(owners, "post_id").groupBy("community_id", "week_start").agg(
        F.count(F.when(F.col("comment_id").isNull(), 1)).alias("n_posts"),
        F.count("comment_id").alias("n_comments"),
        F.avg("score").alias("mean_score"),
    )
