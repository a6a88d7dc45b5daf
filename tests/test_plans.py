"""Physical plans: the layers stay shuffle-free and JVM-side, top-n runs map-side, scans prune."""

from threadmill.operators import layers, posts
from threadmill.sources.landed import ForumTables
from tests import oracle


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_add_no_shuffle_and_no_python(spark, scratch):
    t = ForumTables(spark, oracle.data_root("sf0.001"))
    layers.bronze_layer(t.topic_messages).write.parquet(f"{scratch}/bronze")
    bronze = spark.read.parquet(f"{scratch}/bronze")
    gold = layers.gold_layer(layers.silver_layer(bronze, layers.welcome_prefixes(t.communities)))
    text = plan(gold)
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_listings_use_a_partial_top_n(spark):
    t = ForumTables(spark, oracle.data_root("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(posts.listing_new(posts.latest_posts(t.posts), t.communities, 5))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("WindowGroupLimit") >= 2


def test_scan_prunes_columns(spark):
    t = ForumTables(spark, oracle.data_root("sf0.001"))
    text = plan(t.posts.select("post_id", "score").where("score > 3"))
    assert "ReadSchema: struct<post_id:bigint,score:int>" in text
    assert "PushedFilters: [IsNotNull(score), GreaterThan(score,3)]" in text


def test_bronze_shuffles_once_to_drop_repeated_deliveries(spark):
    t = ForumTables(spark, oracle.data_root("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(layers.bronze_layer(t.topic_messages))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange") == 1
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text
