"""Streams against batch results: several micro-batches, replays and restarts."""

from tests import oracle
from threadmill.operators import layers, messages
from threadmill.sources.landed import ForumTables
from threadmill.sources.sinks import read_resolved, read_table
from threadmill.streaming.layers import LayerSink


def split_topic(spark, root, folder, n=4):
    topic = ForumTables(spark, root).topic_messages
    topic.repartitionByRange(n, "partition", "offset").write.parquet(folder)


def rows(df, cols):
    return oracle.normalized(df.select(*cols).collect())


def test_replayed_batch_adds_nothing(spark, scratch):
    root = oracle.data_root("odd")
    t = ForumTables(spark, root)
    sink = LayerSink(f"{scratch}/tables", layers.welcome_prefixes(t.communities))
    sink(t.topic_messages, 0)
    first = read_table(spark, sink.path("gold")).count()
    sink(t.topic_messages, 0)
    assert read_table(spark, sink.path("gold")).count() == first
    sink(t.topic_messages, 1)
    assert read_resolved(spark, sink.path("gold")).count() == first


def test_layer_stream_entry_point_with_flat_comments(spark, scratch):
    from threadmill.streaming import layers as stream_layers

    root = oracle.data_root("sf0.001")
    ForumTables(spark, root).topic_messages.write.parquet(f"{scratch}/in")
    stream_layers.main(
        [
            "--source", "parquet", "--path", f"{scratch}/in", "--communities", root,
            "--out", f"{scratch}/tables", "--checkpoint", f"{scratch}/ckpt", "--flat-comments", "--available-now",
        ]
    )
    bronze = read_resolved(spark, f"{scratch}/tables/bronze")
    assert dict(bronze.dtypes)["comments"] == "string"
    assert bronze.count() == messages.distinct_records(ForumTables(spark, root).topic_messages).count()
    gold = read_resolved(spark, f"{scratch}/tables/gold")
    assert dict(gold.dtypes)["comments"] == "string"


class _FailingGold(LayerSink):
    """A layer sink whose gold write fails in micro-batch 1."""

    def write_layer(self, layer, rows, batch_id):
        if layer == "gold" and batch_id == 1:
            raise RuntimeError("gold table unavailable")
        super().write_layer(layer, rows, batch_id)
