"""A training corpus from a table of documents, in stages.

Toxic documents go, repeated runs of lines go, one document of each group of near copies stays,
sources are mixed to target weights, and the result is encoded to token ids.  Each stage takes
the session, the documents that the stage before kept, and the folder of tables, and returns a
DataFrame.  ``run`` writes each stage's result and reads it again for the next, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import byte_bpe, lines, mixing, queries, similarity, toxicity
from threadmill.session import cut_lineage


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each row, and its name; written, so that the keys stay the same.

    Ids may repeat or be null.
    """
    name = "_row"
    while name in (c.lower() for c in docs.columns):
        name = "_" + name
    return cut_lineage(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the model learned from ``labels`` takes for toxic.

    Documents without a text are scored like empty ones.
    """
    scored = toxicity.score(docs, queries.toxicity_model(spark, sf_dir), name="_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC_FROM).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later copies of repeated runs of lines; documents that lose all their text go.

    Texts that are null or empty from the start stay.
    """
    kept = lines.remove_repeated_lines(docs, removed="_removed")
    kept = kept.where((F.col("_removed") == 0) | (F.trim("text") != "")).drop("_removed")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id (a null id last).

    Rows without words stay; an empty table stays empty.
    """
    rows, key = with_row_key(docs)
    found = similarity.join_similar(rows, doc_id=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(key))
    first = rows.select(key, "doc_id").join(found, key).groupBy("component_id").agg(F.min_by(key, order).alias(key))
    return rows.join(first, key, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the sources' weights, some more than once: a row for each time.

    A missing source is a source of its own; rows without words go.
    """
    rows, key = with_row_key(docs)
    taken = mixing.with_times_taken(rows, f"{key}_times", doc_id=key).where(F.col(f"{key}_times") > 0)
    times = F.explode(F.sequence(F.lit(1), F.col(f"{key}_times"))).alias(f"{key}_time")
    return taken.select(*docs.columns, times).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to byte-level token ids; a null text has none."""
    tokens = byte_bpe.read_ranks(queries.read_tokenizer("byte_bpe_50k.tiktoken").split("\n"))
    return byte_bpe.encode(docs, tokens).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("source_mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: the token ids of the finished corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
