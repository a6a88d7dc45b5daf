"""Sinks: idempotent batch appends, key resolution, conformance and publishing."""

import pytest
from pyspark.sql import functions as F

from threadmill import schemas
from threadmill.operators import records
from threadmill.sources.sinks import append_batch, read_resolved, read_table, write_topic_records


def test_rewriting_a_batch_replaces_it(spark, scratch):
    path = f"{scratch}/t"
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "id string, v int")
    append_batch(a, path, 0)
    append_batch(a.where("id = 'k1'").withColumn("v", F.lit(10)), path, 1)
    append_batch(a, path, 0)
    stored = read_table(spark, path)
    assert stored.count() == 3
    resolved = {r["id"]: r["v"] for r in read_resolved(spark, path).collect()}
    assert resolved == {"k1": 10, "k2": 2}


def test_upsert_takes_later_all_null_row(spark):
    df = spark.createDataFrame(
        [("a", 0, "x"), ("a", 1, None), ("b", 0, "y"), ("b", 0, "y")], "id string, batch_id long, title string"
    )
    got = {r["id"]: r["title"] for r in records.upsert_by_key(df, ["id"], "batch_id").collect()}
    assert got == {"a": None, "b": "y"}


def test_conform_layer_matches_case_and_fails_on_missing(spark):
    df = spark.createDataFrame([("i", 1, "extra")], "ID string, Score long, batch_id string")
    layer = schemas.BRONZE_FLAT
    with pytest.raises(ValueError):
        records.conform_layer(df, layer)
    full = spark.createDataFrame(
        [("i", "new", "t", 1, "u", 1.0, "b", "[]", 7)],
        "Id string, category string, TITLE string, score int, url string, created_utc double, post_body string, comments string, batch_id int",
    )
    out = records.conform_layer(full, layer)
    assert out.columns == layer.names and out.first()["title"] == "t"


def test_published_records_have_unique_positions(spark, scratch):
    path = f"{scratch}/topic"
    values = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(50)], "value string")
    write_topic_records(values, "forum-posts", "parquet", path)
    write_topic_records(values, "forum-posts", "parquet", path)
    out = read_table(spark, path)
    assert out.count() == 100
    assert out.select("partition", "offset").distinct().count() == 100
    assert out.where(F.col("key").isNotNull()).count() == 0
    assert out.select("topic").distinct().collect()[0][0] == "forum-posts"


def test_bronze_rewrite_diffs(spark):
    raw = spark.createDataFrame(
        [("a", 0, 1.0, "[]"), ("a", 3, 65.0, '[{"body":"x"}]'), ("a", 3, 65.0, '[{"body":"x"}]'), ("b", 1, None, None), ("b", 2, 5.0, None), ("c", 0, 1.0, "[]")],
        "id string, batch_id long, created_utc double, comments string",
    )
    got = {r["id"]: r.asDict() for r in records.bronze_rewrite_diffs(raw).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["created_shift"] == 64.0 and got["a"]["comments_changed"] and got["a"]["n_batches"] == 2
    assert got["b"]["created_shift"] is None and got["b"]["comments_changed"] is False


def test_scratch_scope_removes_only_what_it_made(spark):
    import os

    from threadmill.session import ScratchScope, checkpoint_root, cut_lineage

    keep = cut_lineage(spark.range(5), "kept")
    with ScratchScope(spark) as scope:
        cut_lineage(spark.range(3), "inner").count()
        made = list(scope.made)
    assert len(made) == 1
    assert not os.path.exists(made[0].replace("file:", ""))
    assert keep.count() == 5
    assert checkpoint_root(spark)


def test_compaction_keeps_one_row_per_key(spark, scratch):
    from threadmill.sources.sinks import compact_resolved

    path = f"{scratch}/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    append_batch(rows, path, 0)
    append_batch(rows.where("id = 'a'").withColumn("v", F.lit(5)), path, 1)
    compacted = compact_resolved(spark, path, f"{scratch}/compact")
    assert {r["id"]: (r["v"], r["batch_id"]) for r in compacted.collect()} == {"a": (5, 1), "b": (2, 0)}
    assert read_table(spark, path).count() == 3


def test_refining_twice_leaves_the_rows_of_one_run(spark, scratch):
    from tests import oracle
    from threadmill.plans import refine
    from threadmill.sources.landed import ForumTables

    t = ForumTables(spark, oracle.data_root("odd"))
    out = f"{scratch}/layers"
    first = refine.refine_topic(spark, t.topic_messages, t.communities, out)
    counts = {layer: spark.read.parquet(path).count() for layer, path in first.items()}
    refine.refine_topic(spark, t.topic_messages, t.communities, out)
    again = {layer: spark.read.parquet(path).count() for layer, path in first.items()}
    assert counts == again
    presence = refine.layer_presence(spark, first)
    assert presence.where("not (in_bronze and in_silver and in_gold)").count() == 0
    assert presence.count() == counts["bronze"]


def test_keyed_store_gets_the_batch_columns_only(spark, monkeypatch):
    df = spark.createDataFrame([("k1", 1)], "id string, v int")
    written, write = [], type(df).write
    monkeypatch.setattr(type(df), "write", property(lambda self: written.append(self.columns) or write.fget(self)))
    append_batch(df, None, 3, fmt="noop")
    assert written == [["id", "v"]]
