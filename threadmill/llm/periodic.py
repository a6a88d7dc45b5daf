"""Periodic runs of words: stretches in which a passage repeats itself at least four times.

A run is a stretch with smallest period q (words q apart are identical) that is at least
``max(MIN_WORDS, MIN_REPEATS * q)`` words long and that no neighbouring word extends.  Runs of
all periods are found without trying all starts:

* A run-length grammar of the words is built by recompression: equal neighbours are joined into
  one symbol with a count, then pairs of neighbours into one symbol, in turn, until one symbol
  is left.  Equal stretches get equal symbols but for a few at their ends.
* For each period q, one word in every 3 q is compared with the word q further.  Each long
  enough run holds such a place.  From the equal ones, the grammar tells how far the equality
  goes on to both sides, by stepping over whole symbols.

Results: a null or blank text has no words, no runs and an empty collapsed text; rows that
repeat are treated alike; a text of any length is read whole, by one task.  Columns other than
the text pass through; those named like the output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from threadmill.llm.words import blocks, text_buffers

MIN_WORDS = 6
MIN_REPEATS = 4
# Places whose surroundings are compared at once, some 100 bytes each.
PLACES_AT_ONCE = 1 << 20

RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)


class _Level:
    """One level of the grammar: symbols, where each starts, and its equal neighbours."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray):
        self.symbols, self.starts = symbols, starts
        edges = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        self.first = np.concatenate([[0], edges])
        self.counts = np.diff(np.concatenate([self.first, [len(symbols)]]))
        place, block = np.arange(len(symbols)), np.repeat(np.arange(len(self.first)), self.counts)
        self.behind = place - self.first[block] + 1
        self.ahead = self.counts[block] - self.behind + 1


class Grammar:
    """A run-length grammar of a sequence that starts and ends with a value found nowhere else."""

    def __init__(self, values: np.ndarray):
        self.levels: list[_Level] = []
        symbols, starts = np.asarray(values, np.int64), np.arange(len(values) + 1)
        unused = int(symbols.max()) + 1
        coins = np.random.default_rng(17)
        while True:
            level = _Level(symbols, starts)
            self.levels.append(level)
            if len(symbols) == 1:
                return
            # Equal neighbours become one symbol.
            symbols, starts = symbols[level.first], np.append(starts[level.first], starts[-1])
            many = np.flatnonzero(level.counts > 1)
            symbols, unused = _renamed(symbols, many, level.counts[many], unused)
            # Symbols fall on one of two sides by chance; a left one and the right one after it become one.
            odd = np.uint64(int(coins.integers(2**62)) * 2 + 1)
            right = (symbols.astype(np.uint64) * odd) >> np.uint64(63) == 1
            pairs = np.flatnonzero(~right[:-1] & right[1:])
            symbols, unused = _renamed(symbols, pairs, symbols[pairs + 1], unused)
            kept = np.ones(len(symbols), bool)
            kept[pairs + 1] = False
            symbols, starts = symbols[kept], starts[np.append(kept, True)]

    def equal_length(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many values from places i and j on are equal (``back``: before them); i < j."""
        left, i, j = i, i.copy(), j.copy()
        climbing = np.arange(len(i))
        for level, above in zip(self.levels, self.levels[1:]):
            while len(climbing):
                a, b, equal = self._compare(level, i[climbing], j[climbing], back)
                climbing, a, b = climbing[equal], a[equal], b[equal]
                up = _is_start(above, i[climbing]) & _is_start(above, j[climbing])
                self._step(level, i, j, climbing[~up], a[~up], b[~up], back)
                if up.all():
                    break
        for level in reversed(self.levels):
            active = np.flatnonzero(_is_start(level, i) & _is_start(level, j))
            while len(active):
                a, b, equal = self._compare(level, i[active], j[active], back)
                active = active[equal]
                self._step(level, i, j, active, a[equal], b[equal], back)
        return np.abs(i - left)

    @staticmethod
    def _compare(level: _Level, i: np.ndarray, j: np.ndarray, back: bool) -> tuple[np.ndarray, ...]:
        a, b = np.searchsorted(level.starts, i) - back, np.searchsorted(level.starts, j) - back
        return a, b, level.symbols[a] == level.symbols[b]

    @staticmethod
    def _step(level: _Level, i, j, rows, a, b, back: bool) -> None:
        """Go over the equal symbols a and b, and over equal neighbours that both have."""
        room = level.behind if back else level.ahead
        n = np.minimum(room[a], room[b])
        i[rows], j[rows] = (level.starts[p - n + 1] if back else level.starts[p + n] for p in (a, b))


def _is_start(level: _Level, at: np.ndarray) -> np.ndarray:
    return level.starts[np.searchsorted(level.starts, at)] == at


def _renamed(symbols: np.ndarray, at: np.ndarray, second: np.ndarray, unused: int) -> tuple[np.ndarray, int]:
    """Give the symbols at ``at`` new names, equal where symbol and ``second`` are equal."""
    if not len(at):
        return symbols, unused
    found, names = np.unique(symbols[at] * (int(second.max()) + 1) + second, return_inverse=True)
    symbols = symbols.copy()
    symbols[at] = unused + names
    return symbols, unused + len(found)


def _places(values: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods whose words are equal one period apart, a bounded number at once."""
    places, periods, n = [], [], 0
    for q in range(1, longest // MIN_REPEATS + 1):
        step = (MIN_REPEATS - 1) * q
        at = np.flatnonzero(values[: len(values) - q : step] == values[q::step]) * step
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
            n += len(at)
        if n >= PLACES_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, n = [], [], 0
    if n:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(values: np.ndarray, longest: int) -> np.ndarray:
    """Rows of (start, end, period) of all runs, by start, then period.

    ``values`` holds texts of at most ``longest`` words with a value of its own before, between
    and after them.
    """
    found, grammar = [np.zeros((0, 3), np.int64)], None
    for at, q in _places(values, longest):
        grammar = grammar or Grammar(values)
        start = at - grammar.equal_length(at, at + q, back=True)
        end = at + q + grammar.equal_length(at, at + q)
        kept = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
        found.append(np.unique(np.stack([start, end, q], axis=1)[kept], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The multiples of a run's period give the same stretch again, after it.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _block(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts of a block of texts."""
    words = [t.split() if t else [] for t in texts.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for ws in words for w in ws]
    codes, names = pd.factorize(flat)
    # Every text has a value of its own before it, and one stands at the end.
    before = np.cumsum(sizes + 1) - sizes - 1
    values = np.full(len(flat) + len(words) + 1, -1, np.int64)
    values[before] = len(names) + np.arange(len(words))
    values[-1] = len(names) + len(words)
    values[values < 0] = codes
    runs = runs_of(values, int(sizes.max(initial=0)))
    text = np.searchsorted(before, runs[:, 0], side="right") - 1
    ends = np.searchsorted(text, np.arange(len(words) + 1))
    runs[:, :2] -= (before[text] + 1)[:, None]
    for d in np.unique(text).tolist():
        # Only the first period of a run stays.
        change = np.zeros(sizes[d] + 1, np.int64)
        mine = runs[ends[d] : ends[d + 1]]
        np.add.at(change, mine[:, 0] + mine[:, 2], 1)
        np.add.at(change, mine[:, 1], -1)
        words[d] = [words[d][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    fields = [runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
    lists = pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(f) for f in fields], RUNS.elementType.names)
    )
    return pa.array(sizes), lists, pa.array([b" ".join(ws) for ws in words], pa.binary()).cast(pa.string())


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (by start, then period) and ``collapsed``.

    ``collapsed`` holds the words, one space apart, without those that any run contains after its
    first period.
    """
    added = [
        T.StructField("n_words", T.LongType(), False),
        T.StructField("runs", RUNS, False),
        T.StructField("collapsed", T.StringType(), False),
    ]
    taken = {f.name for f in added}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken]
    schema = T.StructType([*[df.schema.fields[i] for i in kept], *added])
    at = [f.name.lower() for f in df.schema.fields].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            for row, end in blocks(text_buffers(texts)[1]):
                part = batch.slice(row, end - row)
                made = _block(texts.slice(row, end - row))
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], *made], names=schema.names)

    return df.mapInArrow(run, schema)
