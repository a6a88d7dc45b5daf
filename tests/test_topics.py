"""The topic model: whole output, valid mixtures, and better than chance on held-out posts."""

import math
import random

from pyspark.sql import functions as F

from tests import oracle
from threadmill.operators import tokens, topics
from threadmill.sources.landed import ForumTables


def test_every_post_gets_a_mixture_and_topic_words(spark):
    t = ForumTables(spark, oracle.data_root("sf0.01"))
    out = topics.topic_model_gold_tokens(t.posts, k=5, n_words=8).cache()
    n_posts = t.posts.select("post_id").distinct().count()
    assert out.count() == n_posts == out.select("post_id").distinct().count()
    mixed = out.where(F.col("topic_mixture").isNotNull())
    sums = mixed.select(F.aggregate("topic_mixture", F.lit(0.0), lambda a, x: a + x).alias("s"), F.size("topic_mixture").alias("k"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-6) | (F.col("k") != 5)).count() == 0
    assert mixed.count() > n_posts / 2
    assert out.where(F.col("topic_mixture").isNull() & F.col("topic").isNotNull()).count() == 0
    vocab = {r["token"] for r in tokens.topic_model_vocabulary(t.posts, 5).collect()}
    words = {w for r in mixed.select("top_words").distinct().collect() for w in r[0]}
    assert words and words <= vocab
    assert mixed.where(F.size("top_words") != 8).count() == 0


def test_held_out_posts_are_likelier_than_under_a_uniform_model(spark):
    t = ForumTables(spark, oracle.data_root("sf0.1"))
    docs = topics.post_documents(t.posts)
    train = docs.where(F.abs(F.xxhash64("post_id")) % 5 != 0)
    held_out = docs.where(F.abs(F.xxhash64("post_id")) % 5 == 0)
    model = topics.fit_topic_model(train, k=5)
    vectors = model.vectors(held_out).where(F.size(F.col("tokens")) > 0)
    perplexity_bound = model.lda.logPerplexity(vectors)
    assert perplexity_bound < math.log(len(model.vectorizer.vocabulary))


def test_topics_recover_the_subjects_of_made_up_posts(spark):
    r = random.Random(3)
    subjects = [[f"subject{s}word{w}" for w in range(40)] for s in range(4)]
    common = [f"common{w}" for w in range(40)]
    rows = [(i, i % 4, r.choices(subjects[i % 4], k=30) + r.choices(common, k=15)) for i in range(800)]
    docs = spark.createDataFrame(rows, "post_id long, subject int, tokens array<string>").repartition(4)
    found = topics.fit_topic_model(docs, k=8).mixtures(docs)
    topic = F.array_position("topic_mixture", F.array_max("topic_mixture"))
    counts = found.groupBy(topic.alias("topic"), "subject").count().groupBy("topic").agg(F.max("count").alias("n"))
    assert counts.agg(F.sum("n")).first()[0] > 0.9 * len(rows)


def test_months_weigh_scores_by_topic_shares(spark):
    day = 86_400.0
    rows = [(1, 0.0, [0.25, 0.75], 1.0), (1, 30 * day, [1.0, 0.0], 0.5), (1, 31 * day, [1.0, 0.0], 0.5),
            (1, 5.0, None, 0.9), (2, 0.0, [0.5, 0.5], None), (1, 1e15, [0.5, 0.5], 0.1)]
    posts = spark.createDataFrame(rows, "community_id long, created_utc double, topic_mixture array<double>, score double")
    got = {(r[0], str(r[1]), r[2]): tuple(r)[3:] for r in topics.topic_sentiment_monthly(posts, 2).collect()}
    assert got == {
        (1, "1970-01-01", 0): (2, 0.625, 0.6), (1, "1970-01-01", 1): (2, 0.375, 1.0),
        (1, "1970-02-01", 0): (1, 1.0, 0.5), (1, "1970-02-01", 1): (1, 0.0, None),
        (2, "1970-01-01", 0): (1, 0.5, None), (2, "1970-01-01", 1): (1, 0.5, None),
    }
