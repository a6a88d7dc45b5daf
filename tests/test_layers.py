"""Bronze, silver and gold on literal rows, including the documented quirks.

Comment texts below are made up for the test.
"""

from datetime import datetime

from pyspark.sql import functions as F

from threadmill.operators import layers
from threadmill.schemas import BRONZE, COMMUNITIES

WELCOME = "\nWelcome to r/Morocco!"


def bronze_rows(spark, comments, created=1700000065.9, body="The QUICK fox, the fox!"):
    return spark.createDataFrame([("id-1", "new", "t", 1, "u", created, body, comments)], BRONZE)


def test_boilerplate_filter_is_exact_and_drops_null_bodies(spark):
    comments = [
        (WELCOME + " read the rules", 1, 1.0),
        ("Welcome to r/Morocco! no leading newline", 2, 2.0),
        (WELCOME.lower() + " lowercased", 3, 3.0),
        (None, 4, 4.0),
        ("plain", 5, 5.0),
    ]
    df = bronze_rows(spark, comments)
    kept = df.select(layers.drop_boilerplate(F.col("comments"), [WELCOME]).alias("c")).first()["c"]
    assert [c["score"] for c in kept] == [2, 3, 5]


def test_boilerplate_join_path_equals_inline_path(spark):
    comments = [(WELCOME + " x", 1, 1.0), ("keep", 2, 2.0), (None, 3, 3.0), ("\nWelcome to r/Other! y", 4, 4.0)]
    rows = [("a", "new", "t", 1, "u", 1.0, "b", comments), ("b", "new", "t", 1, "u", 1.0, "b", []), ("c", "new", "t", 1, "u", 1.0, "b", None)]
    df = spark.createDataFrame(rows, BRONZE)
    prefixes = [WELCOME, "\nWelcome to r/Other!"]
    communities = spark.createDataFrame(
        [(1, "Morocco", "M", "en", prefixes[0], 1, None), (2, "Other", "O", "en", prefixes[1], 1, None), (3, "X", "X", "en", None, 1, None)],
        COMMUNITIES,
    )
    inline = {r["id"]: r["c"] for r in df.select("id", layers.drop_boilerplate(F.col("comments"), prefixes).alias("c")).collect()}
    joined = {r["id"]: r["comments"] for r in layers.drop_boilerplate_by_join(df, communities.where("welcome_prefix is not null")).collect()}
    assert inline == joined
    assert [c["score"] for c in inline["a"]] == [2] and inline["b"] == [] and inline["c"] is None


def test_link_strip_in_comments_both_ways(spark):
    df = bronze_rows(spark, [("go http://a.b/c). ok", 1, 1.0), (None, 2, 2.0)])
    stripped = df.select(layers.strip_comment_links(F.col("comments")).alias("c")).first()["c"]
    assert [c["body"] for c in stripped] == ["go  ok", None]
    kept = df.select(layers.strip_comment_links(F.col("comments"), enabled=False).alias("c")).first()["c"]
    assert kept[0]["body"] == "go http://a.b/c). ok"


def test_timestamp_in_whole_utc_seconds(spark):
    df = bronze_rows(spark, [])
    silver = layers.silver_layer(df, [WELCOME])
    assert silver.first()["created"] == datetime(2023, 11, 14, 22, 14, 25)
    assert "created_utc" not in silver.columns


def test_timestamp_does_not_depend_on_session_zone(spark):
    df = bronze_rows(spark, [])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        epoch = df.select(F.unix_seconds(layers.normalize_timestamp(F.col("created_utc")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == 1700000065


def test_gold_tokens_and_comment_tokens(spark):
    df = bronze_rows(spark, [("HTTP://X.Y httpd http", 7, 9.0), ("See https://t.co/Ab1 now", 1, 2.0)])
    gold = layers.gold_layer(layers.silver_layer(df, [WELCOME], strip_links=False)).first()
    assert gold["cleaned_post_body"] == "the quick fox, the fox!"
    assert gold["cleaned_post_body_tokens"] == ["quick", "fox", "fox"]
    assert [c["tokens"] for c in gold["comments"]] == [["http"], []]
    assert [c["body"] for c in gold["comments"]] == ["http://x.y httpd http", "see https://t.co/ab1 now"]
    assert gold["comments"][0]["score"] == 7


def test_gold_without_comment_tokens(spark):
    df = bronze_rows(spark, [("Hello World", 1, 2.0)])
    gold = layers.gold_layer(layers.silver_layer(df, []), comment_tokens=False).first()
    assert gold["comments"][0]["body"] == "hello world" and gold["comments"][0]["tokens"] is None


def test_null_row_passes_through_every_layer(spark):
    df = spark.createDataFrame([("id-x", None, None, None, None, None, None, None)], BRONZE)
    gold = layers.gold_layer(layers.silver_layer(df, [WELCOME])).first()
    assert gold["id"] == "id-x"
    assert gold["cleaned_post_body"] is None and gold["cleaned_post_body_tokens"] is None and gold["comments"] is None


def test_project_gold_columns(spark):
    df = bronze_rows(spark, [])
    gold = layers.gold_layer(layers.silver_layer(df, []))
    assert gold.columns == ["id", "category", "title", "score", "comments", "cleaned_post_body", "cleaned_post_body_tokens"]


def test_comment_json_round_trip(spark):
    comments = [("a \"quoted\" body", 1, 2.5), (None, None, 3.0)]
    df = bronze_rows(spark, comments)
    text = df.select(layers.comments_to_json(F.col("comments")).alias("j"))
    assert text.first()["j"] == '[{"body":"a \\"quoted\\" body","score":1,"created_utc":2.5},{"created_utc":3.0}]'
    back = text.select(layers.comments_from_json(F.col("j")).alias("c")).first()["c"]
    assert [tuple(c) for c in back] == comments
    empty = bronze_rows(spark, []).select(layers.comments_to_json(F.col("comments"))).first()[0]
    assert empty == "[]"


def test_comment_words_join_path_equals_inline_path(spark, monkeypatch):
    from tests import oracle
    from threadmill.operators import tokens
    from threadmill.sources.landed import ForumTables

    t = ForumTables(spark, oracle.data_root("odd"))
    inline = tokens.comment_token_frequencies(t.post_comments, layers.welcome_prefixes(t.communities))
    monkeypatch.setattr(layers, "INLINE_PREFIX_LIMIT", 0)
    monkeypatch.setattr(tokens, "welcome_prefixes", lambda c: layers.welcome_prefixes(c, 0))
    joined = tokens.comment_token_frequencies(t.post_comments, t.communities)
    assert oracle.normalized(inline.collect()) == oracle.normalized(joined.collect())


def test_every_layer_keeps_one_row_per_record(spark):
    from tests import oracle
    from threadmill.operators import messages
    from threadmill.sources.landed import ForumTables

    t = ForumTables(spark, oracle.data_root("odd"))
    bronze = layers.bronze_layer(t.topic_messages)
    silver = layers.silver_layer(bronze, t.communities)
    gold = layers.gold_layer(silver)
    n_records = messages.distinct_records(t.topic_messages, ()).count()
    ids = [set(r[0] for r in df.select("id").collect()) for df in (bronze, silver, gold)]
    assert bronze.count() == silver.count() == gold.count() == n_records == len(ids[0])
    assert ids[0] == ids[1] == ids[2]


def test_silver_join_path_equals_inline_path(spark, monkeypatch):
    from tests import oracle
    from threadmill.sources.landed import ForumTables

    t = ForumTables(spark, oracle.data_root("odd"))
    bronze = layers.bronze_layer(t.topic_messages)
    inline = layers.silver_layer(bronze, layers.welcome_prefixes(t.communities))
    original = layers.welcome_prefixes
    monkeypatch.setattr(layers, "welcome_prefixes", lambda c, limit=0: original(c, 0))
    joined = layers.silver_layer(bronze, t.communities)
    assert joined.columns == inline.columns
    assert oracle.normalized(joined.collect()) == oracle.normalized(inline.collect())


def test_times_out_of_range_become_null(spark):
    times = [1.7e15, 1e300, -1e300, float("nan"), None, 1767225600.9, -1.5]
    df = spark.createDataFrame([(t,) for t in times], "t double")
    got = df.select(layers.normalize_timestamp(F.col("t")).cast("long").alias("s")).collect()
    assert [r.s for r in got] == [None, None, None, None, None, 1767225600, -2]
