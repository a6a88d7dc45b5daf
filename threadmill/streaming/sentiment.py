"""Score posts and their comments for sentiment as they arrive on the topic.

The model is learned once and stored; every micro-batch and every restart reads that one, so a
message's scores do not depend on when it came.  A ledger of stored offsets keeps out records that
are delivered again, so the table holds one row per id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.layers import bronze_layer, silver_layer
from threadmill.operators.messages import RECORD_KEY
from threadmill.operators.sentiment import message_sentiment
from threadmill.schemas import BRONZE
from threadmill.session import path_exists
from threadmill.sources.sinks import append_batch
from threadmill.streaming.ledger import OffsetLedger, outside_ranges


def stored_model(spark: SparkSession, path: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model stored at ``path``; it is learned and stored first where there is none.

    A marker is written after the model, so one left half written by a failed run is replaced.
    """
    if not path_exists(spark, f"{path}/complete"):
        train().write().overwrite().save(f"{path}/model")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")
    return PipelineModel.load(f"{path}/model")


class SentimentSink:
    """``foreachBatch`` sink that adds the scores of each micro-batch's new records to a table."""

    def __init__(self, out_dir: str, model: PipelineModel, prefixes: Sequence[str]):
        self.path = f"{out_dir}/scores"
        self.model = model
        self.prefixes = list(prefixes)
        self.ledger = OffsetLedger(f"{out_dir}/stored_offsets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.ledger.before(batch.sparkSession, batch_id)
        new = batch if before is None else outside_ranges(batch, before)
        records = bronze_layer(new, carry=RECORD_KEY).persist()
        try:
            silver = silver_layer(records.select(*BRONZE.names), self.prefixes)
            append_batch(message_sentiment(silver, self.model), self.path, batch_id)
            self.ledger.store(records, before, batch_id)
        finally:
            records.unpersist()
