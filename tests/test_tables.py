"""Tables with versions and the keyed store: replacing, adding columns, failing part way."""

import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import oracle
from threadmill.operators import layers, records
from threadmill.plans import jobs, refine
from threadmill.sources.landed import ForumTables
from threadmill.sources.versioned import VersionedTable


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_compacted_table_reads_as_it_resolved_before(spark, scratch):
    raw = ForumTables(spark, oracle.data_root("odd")).raw_records
    table = VersionedTable(spark, f"{scratch}/t")
    table.append(raw)
    want = rows(records.upsert_by_key(raw, ["id"]))
    assert rows(table.read()) == rows(raw) and rows(table.read_resolved()) == want
    reader = table.read()
    table.compact()
    assert rows(table.read()) == want == rows(table.read_resolved())
    assert rows(reader) == rows(raw)  # a reader from before still finds its files
    table.compact()
    assert rows(table.read()) == want
    last = raw.agg(F.max("batch_id")).first()[0]
    table.append(raw.where("batch_id = 1"))
    assert rows(table.read_resolved()) == want
    later = raw.limit(5).withColumn("batch_id", F.lit(last + 1)).withColumn("title", F.lit("new"))
    table.append(later)
    assert rows(table.read_resolved()) == rows(records.upsert_by_key(raw.union(later), ["id"]))


def test_failed_and_competing_writes_leave_whole_tables(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t")
    row = lambda i, b: spark.createDataFrame([(i, b)], "id string, batch_id long")
    table.append(row("a", 0).union(row("a", 1)))
    real = VersionedTable._add_version
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_add_version", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert table.read().count() == 2

    def overtaken(self, number, content):
        monkeypatch.setattr(VersionedTable, "_add_version", real)
        VersionedTable(spark, self.root).append(row("b", 2))
        return real(self, number, content)

    monkeypatch.setattr(VersionedTable, "_add_version", overtaken)
    table.compact()
    assert rows(table.read()) == rows(row("a", 1).union(row("b", 2)))
    with pytest.raises(ValueError, match="no column"):
        table.append(row("c", 3).withColumn("other", F.lit(1)))


def test_new_model_field_reads_null_in_old_rows(spark, scratch):
    t = ForumTables(spark, oracle.data_root("odd"))
    table = VersionedTable(spark, f"{scratch}/t")
    table.append(t.raw_records)
    # Made up for the test: records that carry the new field, or a value of another type in it.
    value = lambda flair: F.encode(F.lit(json.dumps({"title": "t", "flair": flair, "other": 1})), "UTF-8")
    base = t.topic_messages.limit(1)
    made = [base.withColumn("value", value(f)).withColumn("offset", F.lit(10**9 + i)) for i, f in enumerate(["News", 12, ["x"]])]
    topic = reduce(DataFrame.union, made, t.topic_messages)
    refine.add_model_field(table, topic, "flair", "string")
    got = {r.id: r for r in table.read_resolved().collect()}
    old = {r.id: r for r in records.upsert_by_key(t.raw_records, ["id"]).collect()}
    new = {r.id: r for r in layers.bronze_layer(topic).collect()}
    assert set(got) == set(old) | set(new)
    assert sorted(r.flair or "" for r in got.values() if r.title == "t") == ["", "12", "News"]
    for i, r in got.items():
        assert r.title == (new if i in new else old)[i].title
        assert i in new or r.comments == old[i].comments


def test_queries_over_the_stored_table_give_one_row_per_id(spark):
    root = oracle.data_root("sf0.001")
    for job in (jobs.compact_layer_table, jobs.evolve_bronze_schema):
        df = job(spark, root)
        assert df.count() == df.select("id").distinct().count() > 0
    df = jobs.store_layers_keyed(spark, root)
    assert df.groupBy("layer").count().select("count").distinct().count() == 1
