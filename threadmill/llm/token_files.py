"""Token ids of documents in compressed binary files with random access.

A file holds one independent zstandard frame per document (its ids as little-endian unsigned
32-bit integers), then a frame that readers of plain zstandard skip with the documents' ids,
and last the seek table of the zstandard seekable format: for every frame its compressed size,
its size and a checksum of its content.  A reader decompresses only the documents it is asked
for and checks each one.  Documents lie in ascending order of id, within a file and across
files; the manifest says where each file starts in the sequence of all token ids.

Results: null and empty texts hold the end id alone; a null document id comes first; documents
with the same id follow each other, in no stated order.  Extra columns are not stored.  Each
task writes files under names of its own and only the manifest of finished tasks is read, so
the leftovers of a lost executor do no harm.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm.encoding import PieceEncoder
from threadmill.llm.files import open_input, open_output
from threadmill.session import cut_lineage

SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("known", "u1"), ("doc_id", "<i8")])
READ_BYTES = 8 << 20
MARK, PIECES_PER_TEXT = "\x01", 200
# Words recur from task to task; their ids take some 200 bytes each.
REMEMBERED_PIECES = 1_000_000


class TokenFileWriter:
    """Appends documents to one file; ``close`` writes the document ids and the seek table."""

    def __init__(self, out, level: int = 1):
        self.out, self.pack = out, zstandard.ZstdCompressor(level=level).compress
        self.entries: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        packed = self.pack(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.documents.append((doc_id is not None, doc_id or 0))

    def close(self) -> None:
        ids = np.array(self.documents, dtype=DOCUMENT).tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        table += FOOTER.pack(len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        for magic, content in ((SKIPPABLE_IDS, ids), (SKIPPABLE_TABLE, table)):
            self.out.write(struct.pack("<II", magic, len(content)) + content)
        self.out.close()


class TokenFileReader:
    """Random access to the documents of one file by their place in it."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        source.seek(end - FOOTER.size)
        count, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError("not a token file: the seek table is missing")
        table_at = end - FOOTER.size - count * ENTRY.itemsize
        source.seek(table_at)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.ends = np.cumsum(self.entries["packed"], dtype=np.int64)
        source.seek((int(self.ends[-1]) if count else 0) + 8)
        self.documents = np.frombuffer(source.read(count * DOCUMENT.itemsize), DOCUMENT)
        self.unpack = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self.entries)

    def doc_id(self, i: int) -> int | None:
        return int(self.documents["doc_id"][i]) if self.documents["known"][i] else None

    def read(self, first: int, last: int | None = None) -> list[bytes]:
        """The contents of documents ``first`` up to ``last`` (one document by default)."""
        last = first + 1 if last is None else last
        begin = int(self.ends[first - 1]) if first else 0
        self.source.seek(begin)
        data = memoryview(self.source.read(int(self.ends[last - 1]) - begin))
        out = []
        for i in range(first, last):
            end = int(self.ends[i]) - begin
            content = self.unpack(data[end - int(self.entries["packed"][i]) : end])
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][i]:
                raise ValueError(f"document {self.doc_id(i)}: the checksum does not match")
            out.append(content)
        return out


def encode_pieces(hub: Tokenizer, pieces: list[str]) -> list[list[int]]:
    """The token ids of each piece, for a tokenizer that splits at spaces.

    Short texts cost the tokenizer more by the call than by the character, so the pieces are encoded
    in long texts, each followed by a mark that stands in none of them.
    """
    each = lambda texts: [e.ids for e in hub.encode_batch_fast(texts, add_special_tokens=False)]
    mark = each([MARK])[0]
    parts = [pieces[i : i + PIECES_PER_TEXT] for i in range(0, len(pieces), PIECES_PER_TEXT)]
    out: list[list[int]] = []
    for part, ids in zip(parts, each([f" {MARK} ".join([*part, ""]) for part in parts]), strict=True):
        if len(mark) != 1 or ids.count(mark[0]) != len(part) or any(MARK in p for p in part):
            out += each(part)
            continue
        start = 0
        for _ in part:
            end = ids.index(mark[0], start)
            out.append(ids[start:end])
            start = end + 1
    return out


@functools.lru_cache(maxsize=1)
def load_tokenizer(source: str) -> Tokenizer:
    """The tokenizer of a JSON text, kept for a worker's next tasks: reading it takes about a second."""
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.lru_cache(maxsize=1)
def load_encoder(source: str) -> PieceEncoder:
    """The encoder of a tokenizer's JSON text, kept for a worker's next tasks with the pieces it knows."""
    hub = load_tokenizer(source)
    return PieceEncoder(lambda pieces: encode_pieces(hub, pieces), remember=REMEMBERED_PIECES)


def write_token_files(
    df: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text and write token files; return their manifest.

    ``tokenizer`` is the JSON of a tokenizer that splits at spaces; ``end_id`` closes each
    document.  The manifest has a row per file: ``path``, ``n_docs``, ``n_ids`` and ``start``,
    the number of ids in all files before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; threads of the tokenizer's own would each hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = load_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        path, writer, total = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst", None, 0
        for batch in batches:
            keys, row = batch.column(0).to_pylist(), 0
            for _, ids, ends in encoder(batch.column(1)):
                writer = writer or TokenFileWriter(open_output(path))
                for i in range(len(ends) - 1):
                    doc = np.append(ids[ends[i] : ends[i + 1]], end_id).astype("<u4")
                    writer.add(keys[row + i], doc.tobytes())
                    total += len(doc)
                row += len(ends) - 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "n_docs": [len(writer.entries)], "n_ids": [total]}
            )

    ordered = df.select(F.col(doc_id).cast("long"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    files = cut_lineage(ordered.mapInArrow(run, "part long, path string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def _documents(reader: TokenFileReader, start: int) -> Iterable[pa.RecordBatch]:
    first = 0
    while first < len(reader):
        begin = reader.ends[first] - reader.entries["packed"][first]
        last = max(first + 1, int(np.searchsorted(reader.ends, begin + READ_BYTES)))
        last = min(last, len(reader))
        data = reader.read(first, last)
        counts = np.fromiter(map(len, data), np.int64, len(data)) // 4
        starts = start + np.cumsum(counts) - counts
        start += int(counts.sum())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([reader.doc_id(i) for i in range(first, last)], pa.int64()),
                "start": pa.array(starts),
                "ids": pa.array(data, pa.binary()),
            }
        )
        first = last


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the manifest's files: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` holds the document's ids as
    little-endian unsigned 32-bit integers.  Each file is read by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                with open_input(path) as source:
                    yield from _documents(TokenFileReader(source), start)

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count()), "path").mapInArrow(run, "doc_id long, start long, ids binary")
