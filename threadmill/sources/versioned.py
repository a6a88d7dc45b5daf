"""Batch-appended tables that are replaced in one step.

A table is a folder of data files and a list of versions.  A version is one small file that
names the data folders and the columns that make up the table; the newest one counts.  A write
puts its data into a new folder first and then adds a version, so a reader finds the table as it
was or as it became, also when a run fails part way.  Two writers that start from the same version
cannot both add the next one: the later one takes the other's change into account and tries again.

Folders that no version needs any more stay until the owner of the storage removes them, since a
reader may still be at work on them.  The storage must rename files in one step and refuse to
rename onto an existing one, as HDFS and local folders do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.operators.records import upsert_by_key

# The number of the write that a row came with; between equal batches the later write counts.
_WRITE = "_write"
_BATCH_FOLDER = "for_batch"


class VersionedTable:
    """One table at ``root``, whose rows carry the ``batch_id`` that they were appended in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}" if name else self.root)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    # ---- versions ------------------------------------------------------------------------------

    def version(self) -> tuple[int, dict]:
        """The newest version: its number and its content; 0 for a table without any."""
        numbers = [int(n) for n in self._names("versions") if n.isdigit()]
        if not numbers:
            return 0, {"schema": None, "parts": []}
        file = self._files.open(self._path(f"versions/{max(numbers):020d}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()
        return max(numbers), json.loads(text)

    def _add_version(self, number: int, content: dict) -> bool:
        """Add a version; False when another writer has added one of this number."""
        draft = self._path(f"drafts/{uuid.uuid4().hex}")
        file = self._files.create(draft, False)
        try:
            file.write(bytearray(json.dumps(content).encode()))
        finally:
            file.close()
        self._files.mkdirs(self._path("versions"))
        target = self._path(f"versions/{number:020d}")
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        none = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, target, none)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def _change(self, step: Callable[[dict], dict]) -> None:
        while True:
            number, content = self.version()
            if self._add_version(number + 1, step(content)):
                return

    # ---- reading -------------------------------------------------------------------------------

    def schema(self) -> T.StructType:
        """The table's columns as its newest version declares them."""
        content = self.version()[1]
        if content["schema"] is None:
            raise ValueError(f"{self.root} holds no table yet")
        return T.StructType.fromJson(content["schema"])

    def _rows(self, content: dict) -> DataFrame:
        schema = T.StructType.fromJson(content["schema"]).add(_WRITE, T.LongType())
        paths = [f"{self.root}/{part['path']}" for part in content["parts"]]
        # Files written before a column was added give null for it.
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """All rows as stored."""
        return self._rows(self.version()[1]).drop(_WRITE)

    def read_resolved(self, key: Sequence[str] = ("id",)) -> DataFrame:
        """One row per key: that of the latest batch."""
        return self._resolved(self._rows(self.version()[1]), key).drop(_WRITE)

    @staticmethod
    def _resolved(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        ordered = rows.withColumn("_order", F.struct("batch_id", _WRITE))
        return upsert_by_key(ordered, key, "_order").select(*rows.columns)

    # ---- writing -------------------------------------------------------------------------------

    def append(self, rows: DataFrame) -> None:
        """Add the batches in ``rows``; a batch written before is replaced, unless it was compacted.

        The rows of a compacted batch lose to those of the same batch written again.
        """
        number, content = self.version()
        declared = T.StructType.fromJson(content["schema"]) if content["schema"] else rows.schema
        if unknown := set(rows.columns) - set(declared.names):
            raise ValueError(f"the table has no column(s) {sorted(unknown)}")
        folder = f"data/{uuid.uuid4().hex}"
        written = rows.withColumn(_WRITE, F.lit(number + 1).cast("long")).withColumn(_BATCH_FOLDER, F.col("batch_id"))
        written.write.partitionBy(_BATCH_FOLDER).parquet(f"{self.root}/{folder}")
        names = [n for n in self._names(folder) if n.startswith(f"{_BATCH_FOLDER}=")]
        new = {n.partition("=")[2]: f"{folder}/{n}" for n in names}

        def step(content: dict) -> dict:
            kept = [part for part in content["parts"] if part["batch"] not in new]
            return {"schema": content["schema"] or declared.jsonValue(), "parts": kept + [{"batch": b, "path": p} for b, p in new.items()]}

        self._change(step)

    def add_column(self, name: str, kind: T.DataType | str) -> None:
        """Declare one more column; stored rows read as null there and no file is rewritten."""

        def step(content: dict) -> dict:
            schema = T.StructType.fromJson(content["schema"])
            if name.lower() in (n.lower() for n in schema.names):
                raise ValueError(f"the table has a column {name} already")
            return content | {"schema": schema.add(name, kind).jsonValue()}

        self._change(step)

    def compact(self, key: Sequence[str] = ("id",)) -> None:
        """Replace the stored rows by one row per key, in fewer and larger files.

        Batches appended in the meantime stay beside the compacted rows.
        """
        content = self.version()[1]
        if not content["parts"]:
            return
        folder = f"data/{uuid.uuid4().hex}"
        # The aggregation's partitions are merged to the advised size before they are written.
        self._resolved(self._rows(content), key).write.parquet(f"{self.root}/{folder}")
        done = {part["path"] for part in content["parts"]}

        def step(newest: dict) -> dict:
            kept = [part for part in newest["parts"] if part["path"] not in done]
            return newest | {"parts": [{"batch": None, "path": folder}, *kept]}

        self._change(step)
