"""Decoding, validation and encoding of topic messages on literal records.

All message values below are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from threadmill.functions import message_json as mj
from threadmill.operators import messages
from threadmill.schemas import TOPIC_ENVELOPE

GOOD = {
    "category": "new",
    "title": "Night train",
    "score": 12,
    "url": "https://example.com/p/1",
    "created_utc": 1700000065.0,
    "post_body": "The QUICK fox",
    "comments": [{"body": "See https://t.co/Ab1 now", "score": -2, "created_utc": 1700000126.0}],
}


def _with(**changes):
    doc = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


def records(spark, values):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "forum-posts", 0, i, None, 0) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_ENVELOPE)


VALID = [
    (_with(), 12),
    (_with(score="12"), 12),
    (_with(score=12.0), 12),
    (_with(score="-7"), -7),
    (_with(extra_key="ignored"), 12),
    (_with(created_utc="1700000065.5"), 12),
    (_with(comments=[]), 12),
    ('{"comments": [], "post_body": "", "created_utc": 1, "url": "u", "score": 3, "title": "t", "category": "hot"}', 3),
]

INVALID = [
    (_with(score=1.5), "score"),
    (_with(score=3000000000), "score"),
    (_with(score="1.5"), "score"),
    (_with(score=True), "score"),
    (_with(title=...), "title"),
    (_with(title=None), "title"),
    (_with(title=7), "title"),
    (_with(category=["new"]), "category"),
    (_with(created_utc="yesterday"), "created_utc"),
    (_with(comments=[{"body": None, "score": 1, "created_utc": 2.0}]), "comments"),
    (_with(comments=[{"body": "x", "score": "lots", "created_utc": 2.0}]), "comments"),
    (_with(comments=[{"body": "x", "score": 1}]), "comments"),
    (_with(comments=["not an object"]), "comments"),
    (_with(comments="[]"), "comments"),
    ("nope", "value"),
    ("", "value"),
    (None, "value"),
    ('{"title": "cut off', "value"),
    ("[1, 2]", "value"),
    ("{}", "category"),
]


def test_valid_records_are_normalized(spark):
    values = [v for v, _ in VALID]
    got = messages.validate_messages(records(spark, values), keep=["offset"]).orderBy("offset").collect()
    for (value, score), row in zip(VALID, got):
        assert row["valid"], (value, row["reason"])
        assert row["reason"] is None
        assert row["message"]["score"] == score


def test_invalid_records_name_the_first_failing_field(spark):
    values = [v for v, _ in INVALID]
    got = messages.validate_messages(records(spark, values), keep=["offset"]).orderBy("offset").collect()
    for (value, field), row in zip(INVALID, got):
        assert not row["valid"], value
        assert row["failed_field"] == field, (value, row["failed_field"])
        assert row["reason"] and row["reason"].startswith(field)
        assert row["message"] is None


def test_valid_plus_rejected_equals_input(spark):
    values = [v for v, _ in VALID + INVALID]
    checked = messages.validate_messages(records(spark, values))
    assert checked.where("valid").count() + checked.where("not valid").count() == len(values)


def test_decode_is_lenient_field_by_field(spark):
    value = json.dumps(
        {
            "category": "new",
            "title": 7,
            "score": "12",
            "url": {"nested": 1},
            "created_utc": "1700000000",
            "post_body": "b",
            "comments": [{"body": "x", "score": 1.5, "created_utc": 1}, {"body": None, "score": 2, "created_utc": 2.5}],
            "unknown": True,
        }
    )
    row = messages.decode_messages(records(spark, [value])).first()
    assert row["category"] == "new"
    assert row["title"] == "7"
    assert row["score"] is None
    assert row["url"] is None
    assert row["created_utc"] is None
    assert row["post_body"] == "b"
    assert [tuple(c) for c in row["comments"]] == [("x", None, 1.0), (None, 2, 2.5)]


@pytest.mark.parametrize("value", ["nope", "", None, "[1]", '"text"'])
def test_unparsable_value_gives_all_null_fields(spark, value):
    row = messages.decode_messages(records(spark, [value])).first()
    assert all(row[f] is None for f in ("category", "title", "score", "url", "created_utc", "post_body", "comments"))


def test_encode_then_decode_gives_normalized_fields(spark):
    values = [v for v, _ in VALID]
    recs = records(spark, values)
    encoded = messages.encode_messages(recs)
    assert encoded.count() == len(values)
    for row in encoded.collect():
        doc = json.loads(row["value"])
        assert list(doc) == ["category", "title", "score", "url", "created_utc", "post_body", "comments"]
    back = messages.decode_messages(
        encoded.select(F.col("value").cast("binary").alias("value"), "partition", "offset")
    ).orderBy("offset")
    normalized = messages.validate_messages(recs, keep=["offset"]).orderBy("offset").select("message.*")
    assert [tuple(r) for r in back.drop("partition", "offset").collect()] == [tuple(r) for r in normalized.collect()]


def test_row_id_layout_and_stability(spark):
    recs = records(spark, ["nope", "nope"]).withColumn("offset", F.lit(5).cast("long"))
    ids = {r["id"] for r in messages.assign_row_id(recs).collect()}
    assert len(ids) == 1
    (rid,) = ids
    import hashlib

    h = hashlib.md5(b"forum-posts:0:5").hexdigest()
    assert rid == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_malformed_rows_keep_their_id(spark):
    recs = records(spark, ["nope", _with(), None, "{}"])
    rows = messages.malformed_message_rows(recs).orderBy("offset").collect()
    assert [(r["offset"], r["value_text"]) for r in rows] == [(0, "nope"), (2, None)]
    assert all(len(r["id"]) == 36 for r in rows)


def test_lenient_comment_list_from_stored_text(spark):
    df = spark.createDataFrame(
        [('[{"body":"a","score":1,"created_utc":2.0,"x":1},{"score":"no"}]',), ("[]",), (None,), ('{"body":"a"}',), ("bad",)],
        "t string",
    )
    got = [r[0] for r in df.select(mj.decode_comment_list(F.col("t"))).collect()]
    assert [tuple(c) for c in got[0]] == [("a", 1, 2.0), (None, None, None)]
    assert got[1] == []
    assert got[2] is None and got[3] is None and got[4] is None


def test_invalid_utf8_becomes_replacement_characters(spark):
    # deliberately broken bytes, made up for the test
    rows = [(None, b"ok \xff\xfe end", "forum-posts", 0, 1, None, 0)]
    df = spark.createDataFrame(rows, TOPIC_ENVELOPE)
    text = df.select(messages.value_text(F.col("value"))).first()[0]
    assert text == "ok �� end"


def test_text_behind_the_object_is_refused_and_a_repeated_key_counts_last(spark):
    texts = ['{"title":"a"} x', '{"title":"a"}]', '{"title":"a"},{"title":"b"}', '{"title":"a","title":"b"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = mj.with_message(df, "t").select(F.col("_v.title").cast("string")).collect()
    assert [r[0] for r in got] == [None, None, None, "b"]
    lists = spark.createDataFrame([('[{"body":"a"}] x',), ('[{"body":"a"}]',)], "t string")
    assert [r[0] is None for r in lists.select(mj.decode_comment_list(F.col("t"))).collect()] == [True, False]


def test_text_that_closes_the_wrapped_list_itself_is_refused(spark):
    from pyspark.sql import functions as F

    from threadmill.functions import message_json as mj

    # Made up for the test: objects and lists followed by text that imitates what the reader adds.
    tails = ["", " ", ",null]x", ',{"_end":"x"}]y', ',["x"]]y', "]", "x"]
    df = spark.createDataFrame([(i, '{"title":"t"}' + t, "[]" + t) for i, t in enumerate(tails)], "i int, message string, comments string")
    read = mj.with_message(df, "message").withColumn("_list", mj.decode_comment_list(F.col("comments")))
    found = read.orderBy("i").select(F.col("_v").isNotNull().alias("m"), F.col("_list").isNotNull().alias("c")).collect()
    assert [tuple(r) for r in found] == [(True, True)] * 2 + [(False, False)] * 5
