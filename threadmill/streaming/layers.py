"""Keep the bronze, silver and gold tables current from the topic in one stream.

One query reads each record once.  Every micro-batch is decoded into bronze once (held in
memory for the batch), and bronze, silver and gold are written from it as three appends of
the same ``batch_id``.  Ids come from topic positions, so a replayed micro-batch or a restart
from the checkpoint rewrites the same rows, and a ledger of the offsets stored so far keeps out
records delivered again in a later micro-batch: file tables hold each id once.  A failure in any layer fails the one
query, which stops all three layers together.

Run as its own entry point::

    python -m threadmill.streaming.layers --source kafka --topic forum-posts \\
        --option kafka.bootstrap.servers=broker:9092 --communities /warehouse/forum \\
        --out /warehouse/layers --checkpoint /checkpoints/layers
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from threadmill.operators.layers import bronze_layer, comments_to_json, gold_layer, silver_layer, welcome_prefixes
from threadmill.operators.messages import RECORD_KEY
from threadmill.operators.records import conform_layer
from threadmill.schemas import BRONZE, flat
from threadmill.schemas import LAYERS as SCHEMAS
from threadmill.sources.landed import read_landed
from threadmill.sources.sinks import FILE_FORMATS, append_batch
from threadmill.sources.topic import read_topic_stream
from threadmill.streaming.ledger import OffsetLedger, outside_ranges
from threadmill.streaming.runner import require_checkpoint, start

LAYERS = ("bronze", "silver", "gold")


# Table names of the layers in a keyed store such as Cassandra.
STORE_TABLES = {"bronze": "raw_table", "silver": "silver_table", "gold": "gold_table"}


class LayerSink:
    """``foreachBatch`` sink writing the chosen layers of each micro-batch.

    File formats get one folder per layer under ``out_dir``, partitioned by micro-batch, and a
    ledger of stored offsets beside them.  Other formats (a keyed store that upserts by id) get ``options`` plus ``table`` set to
    the layer's name in ``tables``; ``flat_comments`` serializes comment lists to JSON text
    for stores without nested types.
    """

    def __init__(
        self,
        out_dir: str | None,
        prefixes: Sequence[str],
        layers: Sequence[str] = LAYERS,
        fmt: str = "parquet",
        strip_links: bool = True,
        options: dict[str, str] | None = None,
        flat_comments: bool = False,
        tables: dict[str, str] | None = None,
    ):
        unknown = set(layers) - set(LAYERS)
        if unknown:
            raise ValueError(f"unknown layers {sorted(unknown)}")
        self.out_dir = out_dir.rstrip("/") if out_dir else None
        self.prefixes = list(prefixes)
        self.layers = tuple(layers)
        self.fmt = fmt
        self.strip_links = strip_links
        self.options = dict(options or {})
        self.flat_comments = flat_comments
        self.tables = dict(tables or STORE_TABLES)
        self.ledger = OffsetLedger(f"{self.out_dir}/stored_offsets") if fmt in FILE_FORMATS else None

    def path(self, layer: str) -> str | None:
        return f"{self.out_dir}/{layer}" if self.out_dir else None

    def write_layer(self, layer: str, rows: DataFrame, batch_id: int) -> None:
        if self.flat_comments:
            rows = rows.withColumn("comments", comments_to_json(F.col("comments")))
            rows = conform_layer(rows, flat(SCHEMAS[layer]))
        options = dict(self.options)
        if self.fmt not in FILE_FORMATS:
            options.setdefault("table", self.tables[layer])
        append_batch(rows, self.path(layer), batch_id, self.fmt, options)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.ledger.before(batch.sparkSession, batch_id) if self.ledger else None
        new = batch if before is None else outside_ranges(batch, before)
        records = bronze_layer(new, carry=RECORD_KEY).persist()
        bronze, silver = records.select(*BRONZE.names), None
        try:
            if "bronze" in self.layers:
                self.write_layer("bronze", bronze, batch_id)
            if "silver" in self.layers or "gold" in self.layers:
                silver = silver_layer(bronze, self.prefixes, self.strip_links).persist()
                if "silver" in self.layers:
                    self.write_layer("silver", silver, batch_id)
                if "gold" in self.layers:
                    self.write_layer("gold", gold_layer(silver), batch_id)
            if self.ledger:
                self.ledger.store(records, before, batch_id)
        finally:
            records.unpersist()
            if silver is not None:
                silver.unpersist()


def start_layer_stream(
    records: DataFrame,
    sink: LayerSink,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the layer stream over a streaming DataFrame of topic records."""
    return start(records, require_checkpoint(checkpoint), batch_sink=sink, trigger=trigger, name=name)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Stream topic records into bronze, silver and gold tables.")
    ap.add_argument("--source", default="kafka", help="kafka, or a file format for an envelope folder")
    ap.add_argument("--topic", default=None)
    ap.add_argument("--path", default=None, help="envelope folder when not reading Kafka")
    ap.add_argument("--option", action="append", default=[], help="source option key=value")
    ap.add_argument("--communities", required=True, help="folder holding the communities table")
    ap.add_argument("--out", default=None, help="folder of the layer tables (file formats)")
    ap.add_argument("--sink-format", default="parquet")
    ap.add_argument("--sink-option", action="append", default=[], help="sink option key=value")
    ap.add_argument("--flat-comments", action="store_true", help="store comment lists as JSON text")
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--layers", default=",".join(LAYERS))
    ap.add_argument("--max-offsets-per-trigger", type=int, default=None)
    ap.add_argument("--max-files-per-trigger", type=int, default=None)
    ap.add_argument("--processing-time", default="60 seconds")
    ap.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("threadmill-layers").getOrCreate()
    prefixes = welcome_prefixes(read_landed(spark, args.communities, "communities"))
    if prefixes is None:
        raise SystemExit("too many welcome prefixes to inline into a streaming plan")
    records = read_topic_stream(
        spark,
        args.source,
        path=args.path,
        topic=args.topic,
        options=dict(o.split("=", 1) for o in args.option),
        max_files_per_trigger=args.max_files_per_trigger,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
    )
    sink = LayerSink(
        args.out,
        prefixes,
        args.layers.split(","),
        fmt=args.sink_format,
        options=dict(o.split("=", 1) for o in args.sink_option),
        flat_comments=args.flat_comments,
    )
    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.processing_time}
    query = start_layer_stream(records, sink, args.checkpoint, trigger=trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
