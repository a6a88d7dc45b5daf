"""The operators of this subpackage applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet`` and ``labels.parquet``, and returns its whole result.  Tokenizer files are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import (
    byte_bpe,
    katz,
    lines,
    mixing,
    neighbours,
    personal_data,
    search,
    similarity,
    token_files,
    toxicity,
    warc,
)
from threadmill.session import scratch_dir


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the token files, with their number and checksum."""
    manifest = token_files.write_token_files(
        documents(spark, folder), scratch_dir(spark, "tokens"), read_tokenizer("word_bpe_49k.json"), end_id=1
    )
    return token_files.read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def write_and_read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the WARC archives store in full and which refer to an equal page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = warc.write_archives(pages, scratch_dir(spark, "warc"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1)
    return warc.read_archives(archives).select(
        F.nullif(page("record_id"), F.lit("")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.nullif(page("refers_to"), F.lit("")).cast("long").alias("refers_to"),
    )


def encode_and_decode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The number and a digest of each document's byte-level token ids, and of the decoded bytes."""
    tokens = byte_bpe.read_ranks(read_tokenizer("byte_bpe_50k.tiktoken").split("\n"))
    coded = byte_bpe.encode(documents(spark, folder).select("doc_id", "text"), tokens).drop("text")
    return byte_bpe.decode(coded, tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at 5 : 2 : 1 takes."""
    docs = documents(spark, folder)
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


TOXIC_FROM = 0.7


def held_out() -> Column:
    """Whether a document is kept from training: one in three, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str):
    """The toxicity model learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    labels = toxicity.labelled_rows(labels, "doc_id", "toxic")
    # At most ``toxicity.TRAINING_DOCUMENTS`` ids with a label each.
    rows = documents(spark, folder).select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return toxicity.train(rows, "text", "_label")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and which are taken to be."""
    model = toxicity_model(spark, folder)
    scored = toxicity.score(documents(spark, folder).select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or part of it, holds."""
    return lines.remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of each document: counts by kind, a digest of the base finds, and all spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))
    base = F.filter("personal_data", lambda s: s["base"])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal_data")).alias("spans"),
    )


RESULTS_PER_QUERY = 10


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that best match the text of every twentieth document, itself included."""
    docs = documents(spark, folder)
    return search.search(docs, docs.where("doc_id % 20 = 0"), RESULTS_PER_QUERY, "doc_id")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: at least 85 % of their 4-word grams in common."""
    return similarity.join_similar(documents(spark, folder), n=4, percent=85)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = neighbours.usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    queries = vectors.where("node % 20 = 0")
    found = neighbours.search(vectors, neighbours.neighbour_graph(vectors), queries, k=20)
    return found.select(F.col("node").alias("query_id"), "rank", F.col("near").alias("vec_id"), "score")


def score_with_back_off(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model learned from six documents in seven."""
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scored = katz.score(documents(spark, folder), "doc_id", "text", learned)
    return scored.select(
        F.col("key").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
