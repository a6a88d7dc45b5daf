"""Encoders against the tokenizer libraries, and round trips through token files and archives."""

import gzip
import io
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from threadmill.llm import byte_bpe, encoding, token_files, warc
from threadmill.llm.files import open_input
from threadmill.llm.queries import read_tokenizer

TEXTS = [
    "Plain words, it's all  there.", None, "", " ", "a \n b\n", "x y 　z", "日本語 \U0001f642 \x00",
    "tail ", "long " * 30_000, "Plain words, it's all  there.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, " ", "again"), (None, "no id", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(docs):
    tokens = byte_bpe.read_ranks(read_tokenizer("byte_bpe_50k.tiktoken").split("\n"))
    ranks = {t: i for i, t in enumerate(tokens)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_files_hold_all_ids_in_order_of_document(docs, scratch):
    manifest = token_files.write_token_files(docs, scratch, read_tokenizer("word_bpe_49k.json"), end_id=1)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.start == start
        start += len(ids)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda d: -1 if d is None else d)
    with open_input(manifest.first().path) as source:
        reader = token_files.TokenFileReader(source)
        assert len(reader.read(len(reader) - 1)) == 1


def test_damaged_token_file_is_refused(docs, scratch):
    manifest = token_files.write_token_files(docs.limit(1), scratch, read_tokenizer("word_bpe_49k.json"), end_id=1)
    path = manifest.first().path.removeprefix("file:")
    data = bytearray(open(path, "rb").read())
    table = token_files.TokenFileReader(open_input(path))
    data[-token_files.FOOTER.size - 1] ^= 1  # made up for the test: one bit of the checksum is wrong
    with open(path, "wb") as file:
        file.write(data)
    assert len(table) == 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.TokenFileReader(open_input(path)).read(0)


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_archives_give_each_page_once_however_they_are_split(spark, scratch, split_bytes):
    pages = [(i, f"http://host.example/{i}", f"<p>{i % 4}</p>" * (i % 4)) for i in range(40)]
    pages += [(40, None, None), (41, "bad\nurl", "\x1f\u008b\x08"), (None, "u", "<p>1</p>"), (5, "again", "<p>1</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(df, scratch), split_bytes).collect()
    assert len(rows) == len(pages)
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    name = lambda page_id: f"urn:page:{page_id}"
    expected = [
        (name(p), None if first[h or ""] == p else name(first[h or ""]), len((h or "").encode())) for p, _, h in pages
    ]
    expected.sort(key=str)
    assert sorted(((r.record_id, r.refers_to, r.payload_bytes) for r in rows), key=str) == expected
    for row in rows:
        assert (row.record_type == "response") == (row.refers_to is None)
        assert row.payload is None or len(row.payload) == row.payload_bytes


def test_archive_reads_may_end_anywhere_in_a_record(monkeypatch):
    records = [warc.record_bytes(i, "http://host.example", b"<p>page</p>" * i, None, "1970-01-01T00:00:00Z") for i in range(3)]
    archive = b"".join(gzip.compress(r) for r in records)
    for size in range(1, len(archive) + 1):
        monkeypatch.setattr(warc, "CHUNK_BYTES", size)
        assert list(warc.members(io.BytesIO(archive), 0, len(archive))) == records


def test_empty_tables_give_no_rows(docs, spark, scratch):
    none = docs.where("false")
    manifest = token_files.write_token_files(none, scratch, read_tokenizer("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(manifest).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, scratch)).count() == 0


def test_encoding_large_batches_needs_little_memory():
    text = " ".join(f"w{i % 5000}" for i in range(200_000))
    texts = pa.array([text] * 20)
    encoder = encoding.PieceEncoder(lambda pieces: [[len(p), 7] for p in pieces])
    tracemalloc.start()
    try:
        n_ids = sum(len(ids) for _, ids, _ in encoder(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_ids == 20 * 200_000 * 2
    assert peak < 64 << 20


def test_a_worker_reads_a_tokenizer_once():
    source = read_tokenizer("word_bpe_49k.json")
    assert token_files.load_tokenizer(source) is token_files.load_tokenizer(source[:1] + source[1:])


def test_pieces_encoded_together_keep_their_own_ids():
    hub = token_files.load_tokenizer(read_tokenizer("word_bpe_49k.json"))
    pieces = [f"word{i}," for i in range(450)] + ["", "a\nb", "it's", "\u0301x", "<|endoftext|>", "made\x01up"]
    each = [hub.encode(p, add_special_tokens=False).ids for p in pieces]
    calls = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return hub.encode_batch_fast(texts, **options)

    assert token_files.encode_pieces(Counting(), pieces[:450]) == each[:450]
    assert len(calls) < 10
    assert token_files.encode_pieces(hub, pieces) == each


def test_encoder_forgets_long_pieces_by_their_length():
    encoder = encoding.PieceEncoder(lambda pieces: [[len(p)] for p in pieces], remember=10)
    for i in range(5):
        list(encoder(pa.array([f"{i}" * 1_000])))
        assert len(encoder.known) == 1


def test_byte_encoder_keeps_the_ids_of_few_pieces():
    encoder = byte_bpe.make_encoder([bytes([i]) for i in range(256)])
    for start in range(0, 300_000, 50_000):
        list(encoder(pa.array([" ".join(map(str, range(start, start + 50_000)))])))
    assert len(encoder.known) <= 150_001
