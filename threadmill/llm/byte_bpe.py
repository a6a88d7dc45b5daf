"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The model is serialized directly from the vocabulary: every token's bytes become characters
(one printable character for each byte value), its score is the negative of its rank, and the
normalizer is the identity.  Nothing is trained.  Sentencepiece joins the pair with the best
score first, the leftmost of equals, which is byte-pair merging by rank.

Results: a null text counts as empty and has no ids; any text, however long, is encoded whole;
``decode`` returns the bytes of the text.  Only the text (or ids) column is read and one column
is added, so extra columns pass through; a column of the output's name is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from threadmill.llm.encoding import PieceEncoder, gather

# How texts are split before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Each byte value stands as the character this far above it, none of them white space.
FIRST_BYTE_CHAR = 0x100


def read_ranks(lines: list[str]) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` per line), placed by rank."""
    pairs = [line.split() for line in lines if line and line.strip()]
    tokens: list[bytes] = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def to_pieces(words: list[str]) -> list[str]:
    """The words with every byte of their UTF-8 form written as one character."""
    if not words:
        return []
    # 0xFF occurs in no UTF-8 text, so it can stand between the words.
    data = np.frombuffer(b"\xff".join(w.encode() for w in words), np.uint8)
    chars = (data.astype("<u2") + FIRST_BYTE_CHAR).tobytes().decode("utf-16-le")
    return chars.split(chr(FIRST_BYTE_CHAR + 0xFF))


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialized sentencepiece BPE model whose piece ids are the ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(chr(FIRST_BYTE_CHAR + b) for b in token), score=-float(rank))
    unknown = model.pieces.add(piece="<unk>", score=0.0)
    unknown.type = sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


def make_encoder(tokens: list[bytes]) -> PieceEncoder:
    """An encoder of whole texts; each match of the split pattern is merged by itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
    split = regex.compile(SPLIT_PATTERN)

    def encode(texts: list[str]) -> list[list[int]]:
        words = [split.findall(t) for t in texts]
        ids = processor.encode(to_pieces([w for ws in words for w in ws]), num_threads=1)
        if len(ids) == len(texts) and all(words):
            return ids
        rest = iter(ids)
        return [[i for _ in ws for i in next(rest)] for ws in words]

    # A space before white space or at the end belongs to the white space before it.
    return PieceEncoder(encode, keep_space=True, glued=lambda piece: not piece or piece[0].isspace())


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array column."""
    return _with_column(df, text, ids, T.ArrayType(T.IntegerType(), False), lambda: _encode_texts(make_encoder(tokens)))


def decode(df: DataFrame, tokens: list[bytes], ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; null ids give null."""
    return _with_column(df, ids, data, T.BinaryType(), lambda: _decode_ids(tokens))


def _encode_texts(encoder: PieceEncoder):
    def run(texts: pa.Array) -> Iterator[pa.Array]:
        for _, ids, ends in encoder(texts):
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return run


def _decode_ids(tokens: list[bytes]):
    flat = np.frombuffer(b"".join(tokens), np.uint8)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.cumsum(lengths) - lengths

    def run(lists: pa.Array) -> Iterator[pa.Array]:
        step = 500
        for row in range(0, len(lists), step):
            part = lists.slice(row, step)
            at = np.concatenate([[0], np.cumsum(np.asarray(part.value_lengths().fill_null(0), dtype=np.int64))])
            ids = np.asarray(part.flatten(), dtype=np.int64)
            data = gather(flat, starts[ids], lengths[ids])
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])[at].astype(np.int32)
            out = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.compute.if_else(part.is_valid(), out, None) if part.null_count else out

    return run


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, make) -> DataFrame:
    """Add a column that a function of Arrow arrays makes from ``source``, batch by batch."""
    kept = [f for f in df.schema.fields if f.name.lower() != name.lower()]
    schema = T.StructType([*kept, T.StructField(name, kind)])
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() != name.lower()]
    at = [f.name.lower() for f in df.schema.fields].index(source.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker may still hold memory that its earlier tasks have freed.
        pa.default_memory_pool().release_unused()
        work = make()
        for batch in batches:
            row = 0
            for made in work(batch.column(at)):
                part = batch.slice(row, len(made))
                row += len(made)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in places], made], names=[f.name for f in schema.fields]
                )

    return df.mapInArrow(run, schema)
