"""Encoding whole texts by encoding each distinct piece between spaces once.

Tokenizers that never join characters across a space give the same ids for a text as for its
pieces in a row.  Natural text repeats its pieces, so a batch is split with Arrow, its distinct
pieces are encoded once (and remembered for later batches), and ids are gathered with NumPy.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmill.llm.words import blocks, text_buffers

# Splitting and gathering take some 20 times a block's size, in each of an executor's workers.
BLOCK_BYTES = 2 << 20
# Pieces that an encoder keeps the ids of, some 200 bytes each, if they have this many characters on average.
PIECE_CHARS = 16
REMEMBERED_PIECES = 100_000
PIECES_AT_ONCE = 5_000


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + count]``, one after another."""
    total = int(counts.sum())
    ends = np.cumsum(counts)
    return flat[np.repeat(starts - (ends - counts), counts) + np.arange(total)]


class PieceEncoder:
    """Ids of whole texts from ``encode``, which takes a list of distinct strings.

    ``keep_space``: pieces after the first are encoded with the space before them.
    ``glued``: tells which pieces need the text around them; a text that holds one is encoded whole.
    ``remember``: above so many known pieces, or as much text, all are forgotten.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        keep_space: bool = False,
        glued: Callable[[str], bool] | None = None,
        remember: int = REMEMBERED_PIECES,
    ):
        self.encode, self.keep_space, self.glued, self.remember = encode, keep_space, glued, remember
        self.known: dict[str, bytes] = {}  # the ids as 32-bit integers
        self.known_chars = 0

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        if max(len(self.known), self.known_chars // PIECE_CHARS) > self.remember:
            self.known.clear()
            self.known_chars = 0
        known = self.known
        new = [p for p in pieces if p not in known]
        self.known_chars += sum(map(len, new))
        for start in range(0, len(new), PIECES_AT_ONCE):
            part = new[start : start + PIECES_AT_ONCE]
            known.update((p, array("i", ids).tobytes()) for p, ids in zip(part, self.encode(part), strict=True))
        return [known[p] for p in pieces]

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        at = np.asarray(lists.offsets, dtype=np.int64)
        at = at - at[0]
        coded = lists.flatten().dictionary_encode()
        code = np.asarray(coded.indices, dtype=np.int64)
        names = coded.dictionary.to_pylist()
        whole = np.zeros(len(texts), dtype=bool)
        if self.glued:
            odd = np.fromiter(map(self.glued, names), bool, len(names))
            if odd.any():
                whole = np.add.reduceat(odd[code].astype(np.int64), at[:-1]) > 0
        if self.keep_space:
            code = 2 * code + 1
            code[at[:-1]] -= 1
            used = np.zeros(2 * len(names), dtype=bool)
            used[code] = True
            code = (np.cumsum(used) - 1)[code]
            names = [" " + names[c >> 1] if c & 1 else names[c >> 1] for c in np.flatnonzero(used).tolist()]
        ids = self._ids_of(names)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        counts = lengths[code]
        out = gather(flat, (np.cumsum(lengths) - lengths)[code], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])[at]
        if not whole.any():
            return out, ends
        rows = np.flatnonzero(whole)
        again = dict(zip(rows.tolist(), self.encode(texts.take(pa.array(rows)).to_pylist()), strict=True))
        parts = [
            np.asarray(again[i], dtype=np.int32) if i in again else out[ends[i] : ends[i + 1]]
            for i in range(len(texts))
        ]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of texts as (first row, ids, id offsets per text); a null text counts as empty."""
        texts = texts.fill_null("") if texts.null_count else texts
        _, offsets = text_buffers(texts)
        for row, end in blocks(offsets, BLOCK_BYTES):
            yield row, *self._block(texts.slice(row, end - row))
