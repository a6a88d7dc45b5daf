"""Sentiment scores on judged texts kept from training, and the weekly report built on them."""

import pytest
from pyspark.sql import functions as F

from tests import oracle
from threadmill.operators import layers, sentiment
from threadmill.sources.landed import ForumTables


def test_scores_beat_the_majority_on_texts_kept_from_training(spark):
    t = ForumTables(spark, oracle.data_root("sf0.1"))
    texts = sentiment.forum_texts(t.posts, t.post_comments)
    judged = sentiment.judged_texts(texts, t.sentiment_labels).cache()
    kept = F.pmod(F.xxhash64("post_id", F.coalesce("comment_id", F.lit(0))), F.lit(5)) == 0
    model = sentiment.train_sentiment(judged.where(~kept))
    right = ((F.col("score") > 0.5) == F.col("positive")).cast("int")
    n, hits, positive = sentiment.with_sentiment(judged.where(kept), model).agg(
        F.count(F.lit(1)), F.avg(right), F.avg(F.col("positive").cast("int"))
    ).first()
    assert n > 1000 and hits > 0.85 > max(positive, 1 - positive) + 0.2


def test_every_text_has_one_score_and_counts_in_its_week(spark):
    posts = [(1, 7, "good day", "wonderful", 1.0, 1), (1, 7, "good day", "great", 1.0, 2), (2, 7, "bad", "", 1e15, 1), (3, 8, "so", None, 604_800.0, 1)]
    comments = [(10, 1, "great news", 400_000.0, False), (10, 1, "great news", 400_000.0, False), (11, 1, None, None, False),
                (12, 3, "bad http://great.test", 604_900.0, False), (13, 1, None, None, True), (14, 99, "good", 5.0, False)]
    p = spark.createDataFrame(posts, "post_id long, community_id long, title string, selftext string, created_utc double, v int")
    p = p.withColumn("retrieved_at", F.timestamp_seconds("v"))
    c = spark.createDataFrame(comments, "comment_id long, post_id long, body string, created_utc double, is_stub boolean")
    # Made up: readers like 'great' and dislike 'bad'.
    labels = spark.createDataFrame([(1, 10, True), (1, None, True), (3, 12, False), (2, None, False), (2, None, False)], "post_id long, comment_id long, positive boolean")
    scores = sentiment.forum_sentiment(p, c, labels).cache()
    by = {(r.post_id, r.comment_id): r.score for r in scores.collect()}
    assert set(by) == {(1, None), (2, None), (3, None), (1, 10), (1, 11), (3, 12), (99, 14)} and scores.count() == 7
    assert all(0 < s < 1 for s in by.values()) and by[1, 10] > 0.5 > by[2, None]
    weeks = {(r.community_id, str(r.week_start)): r for r in sentiment.community_sentiment_weekly(p, scores).collect()}
    assert set(weeks) == {(7, "1969-12-29"), (7, "1970-01-05"), (8, "1970-01-05")}
    third = weeks[8, "1970-01-05"]
    assert (third.n_posts, third.n_comments) == (1, 1) and third.mean_score == pytest.approx((by[3, None] + by[3, 12]) / 2)
