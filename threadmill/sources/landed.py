"""Landed forum tables, always read with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files); the root and
the format are arguments, so the same readers serve local tests and a cluster's warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill import schemas


def table_path(root: str, name: str) -> str:
    """The location of a landed table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared schema, never an inferred one."""
    return spark.read.schema(schemas.LANDED[name]).format(fmt).load(table_path(root, name))


class ForumTables:
    """The landed tables below one root folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name, self.fmt)

    @property
    def communities(self) -> DataFrame:
        return self._read("communities")

    @property
    def posts(self) -> DataFrame:
        return self._read("posts")

    @property
    def post_comments(self) -> DataFrame:
        return self._read("post_comments")

    @property
    def poll_snapshots(self) -> DataFrame:
        return self._read("poll_snapshots")

    @property
    def topic_messages(self) -> DataFrame:
        return self._read("topic_messages")

    @property
    def raw_records(self) -> DataFrame:
        return self._read("raw_records")

    @property
    def sentiment_labels(self) -> DataFrame:
        return self._read("sentiment_labels")

    @property
    def archive_posts(self) -> DataFrame:
        return self._read("archive_posts")
