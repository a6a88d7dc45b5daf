"""A topic model over post content words, the use the gold layer prepares text for.

Posts (latest retrievals) are turned into term-count vectors over the words found in at
least ``min_df`` posts, and an LDA model is fit with Spark ML's distributed online
optimizer.  Each post gets its topic mixture; each topic is described by its top words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import text as tx
from threadmill.functions.time import utc_month
from threadmill.operators.tokens import post_tokens
from threadmill.session import cut_lineage

# Each of the optimizer's rounds draws a quarter of the posts at random; over all rounds a post is drawn
# 15 times on average, so all posts shape the topics.  With draws that large, early rounds may move the
# topics far (Spark's default offset is 1024).
ROUNDS = 60
POSTS_PER_ROUND = 0.25
LEARNING_OFFSET = 10.0


@dataclass
class TopicModel:
    vectorizer: CountVectorizerModel
    lda: LDAModel

    def vectors(self, docs: DataFrame) -> DataFrame:
        return self.vectorizer.transform(docs)

    def mixtures(self, docs: DataFrame) -> DataFrame:
        """Add ``topic_mixture``, the share of each topic; null for a text without vocabulary words."""
        mixture = vector_to_array("topicDistribution")
        has_words = F.aggregate(mixture, F.lit(0.0), lambda a, x: a + x) > 0
        return self.lda.transform(self.vectors(docs)).select(*docs.columns, F.when(has_words, mixture).alias("topic_mixture"))

    def topic_words(self, n_words: int = 10) -> DataFrame:
        """One row per topic: its top words, most weighted first, with their weights.

        The model's description has k rows of ``n_words`` entries, so it is read on the
        driver, where the fitted vocabulary already lives.
        """
        vocab = self.vectorizer.vocabulary
        rows = [
            (int(r["topic"]), [vocab[i] for i in r["termIndices"]], [float(w) for w in r["termWeights"]])
            for r in self.lda.describeTopics(n_words).collect()
        ]
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(rows, "topic int, top_words array<string>, word_weights array<double>")


def post_documents(posts: DataFrame) -> DataFrame:
    """Latest post retrievals with their content tokens (the gold body tokens)."""
    return post_tokens(posts).select("post_id", "community_id", "tokens").where(F.col("tokens").isNotNull())


def fit_topic_model(
    docs: DataFrame, k: int = 10, min_df: int = 5, max_iter: int = ROUNDS, seed: int = 7
) -> TopicModel:
    """Fit the vocabulary (words in at least ``min_df`` posts) and an LDA model on ``docs``."""
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_df)).fit(docs)
    # The optimizer reads the vectors in every round.
    vectors = cut_lineage(vectorizer.transform(docs).select("features"), "topic-vectors")
    lda = LDA(
        k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=POSTS_PER_ROUND, learningOffset=LEARNING_OFFSET
    )
    return TopicModel(vectorizer, lda.fit(vectors))


def topic_model_gold_tokens(posts: DataFrame, k: int = 10, n_words: int = 10, seed: int = 7) -> DataFrame:
    """Each post's topic mixture, its dominant topic and that topic's top words.

    A post without any vocabulary word has no mixture: its mixture, topic and words are null.
    """
    docs = post_documents(posts)
    model = fit_topic_model(docs, k=k, seed=seed)
    mixtures = model.mixtures(docs)
    dominant = F.array_position(F.col("topic_mixture"), F.array_max("topic_mixture")) - 1
    with_top = mixtures.select(
        "post_id",
        "community_id",
        dominant.cast("int").alias("topic"),
        F.array_max("topic_mixture").alias("topic_weight"),
        "topic_mixture",
    )
    words = model.topic_words(n_words).select("topic", "top_words")
    return with_top.join(F.broadcast(words), "topic", "left").select(
        "post_id", "community_id", "topic", "topic_weight", "topic_mixture", "top_words"
    )


def archive_documents(archive_posts: DataFrame) -> DataFrame:
    """Each post of an archive export once, with its content tokens; posts without a text have none."""
    posts = archive_posts.dropDuplicates(["post_id"])
    return posts.withColumn("tokens", F.coalesce(tx.content_tokens(F.col("selftext")), F.array().cast("array<string>")))


def topic_sentiment_monthly(posts: DataFrame, k: int) -> DataFrame:
    """Per community and month of writing: how much is written about each topic, and how positively.

    ``posts`` has ``community_id, created_utc, topic_mixture, score``.  ``topic_share`` is the mean
    share of a topic; ``mean_score`` weighs each post's score by its share.  Posts without a mixture
    or a time are left out; a post without a score counts in the shares only.
    """
    # All topics are summed in one row per group, so posts are not multiplied by the topics.
    share = lambda i: F.col("topic_mixture")[i]
    scored = lambda i: F.when(F.col("score").isNotNull(), share(i))
    sums = [
        F.struct(
            F.lit(i).alias("topic"),
            F.avg(share(i)).alias("topic_share"),
            F.try_divide(F.sum(share(i) * F.col("score")), F.sum(scored(i))).alias("mean_score"),
        )
        for i in range(k)
    ]
    dated = posts.withColumn("month", utc_month(F.col("created_utc")))
    months = (
        dated.where(F.col("month").isNotNull() & F.col("topic_mixture").isNotNull())
        .groupBy("community_id", "month")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.array(*sums).alias("_topics"))
    )
    return months.select("community_id", "month", "n_posts", F.inline("_topics")).select(
        "community_id", "month", "topic", "n_posts", "topic_share", "mean_score"
    )
