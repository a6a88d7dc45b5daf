"""Katz back-off language model: log probability of whole documents under n-gram counts.

Tokens are the words of a text, with A-Z lower-cased, and one end after them.  An n-gram seen in
training has its count over its history's, discounted by Good-Turing for counts up to
``DISCOUNTED``; the mass so freed goes to the words never seen after that history, in proportion
to their probability under a history one word shorter, so that every history's probabilities add
up to 1.  Single words have add-one probabilities, with one unknown word.

Texts have far more distinct n-grams than a row each could be shuffled for.  So documents are
held in blocks of some million tokens.  Order by order, each block sends its distinct n-grams,
packed, to the partitions of the count table; a partition adds up the counts of its n-grams and
answers each block in the order it asked.  A history lies in one partition with all that
follows it; one with a large share of all tokens is spread over many, and its sums are added up.

Results: a null or blank text has the end as its only token; rows that repeat are scored, and
learned from, each by itself; without any training rows all tokens are equally unknown; texts
are read whole.  Words are told apart by 64-bit hashes.  Other columns than those named do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.llm.packed import DELETE_SHUFFLES, pack, settings, signed, unpack
from threadmill.llm.words import mix, text_words
from threadmill.session import ScratchScope, scratch_dir

DISCOUNTED = 5
# Distinct n-grams that a partition of the count table gets from all blocks, about.
PARTITION_GRAMS = 1_000_000
# Histories with more training tokens than this, and than one in SPREAD of all, are spread over
# partitions: at most SPREAD histories, whose sums every task holds.
SPREAD_TOKENS, SPREAD = 100_000, 100_000
END, START, UNSEEN = 0, 0, -1


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back; its shuffle files go once it is written."""
    with settings(df.sparkSession, DELETE_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- the model's figures for one order of n-grams ------------------------------------------------


def discounts(of_count: np.ndarray) -> np.ndarray:
    """Good-Turing discounts for counts 0 to DISCOUNTED; ``of_count[r]`` n-grams occur r times.

    Where the counts of counts give none between 0 and 1, as in small corpora, half an occurrence
    is taken from each count.
    """
    r, n = np.arange(1, DISCOUNTED + 1), of_count.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        d = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
    good = np.isfinite(d).all() and (d > 0).all() and (d < 1).all()
    return np.concatenate([[0], d if good else (r - 0.5) / r])


@dataclass
class Order:
    """What every task knows of the n-grams of one order."""

    partitions: int
    discount: np.ndarray = field(default_factory=lambda: np.zeros(DISCOUNTED + 1))
    spread: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # histories, ascending
    sums: np.ndarray = field(default_factory=lambda: np.zeros((0, DISCOUNTED + 1)))  # their sums

    def seen(self, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The discounted probability of n-grams with a count, given their history's total."""
        low = np.minimum(count, DISCOUNTED)
        return np.where(count > DISCOUNTED, 1.0, self.discount[low]) * count / total

    def left(self, sums: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The back-off weight of histories: the mass left over, by the shorter history's mass."""
        r = np.arange(1, DISCOUNTED + 1)
        freed = sums[:, :-1] @ ((1 - self.discount[1:]) * r) + (sums[:, :-1].sum(axis=1) == 0)
        return freed / total / (1 - sums[:, -1])


@dataclass
class Model:
    """``tokens``, ``words`` and ``texts`` of training; ``orders[k]`` is for n-grams of k + 2 words."""

    tokens: int = 0
    words: int = 0
    texts: int = 0
    orders: list[Order] = field(default_factory=list)

    def shorter(self, order: int, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Probability of what follows, one order below ``order``, where it has a count."""
        if order == 0:
            return (count + 1) / (self.tokens + self.words + 1)
        return self.orders[order - 1].seen(count, total)

    def spread_from(self) -> int:
        return max(SPREAD_TOKENS, self.tokens // SPREAD)


# ---- blocks of documents -----------------------------------------------------------------------------


def _blocks(docs: DataFrame, key: str, text: str, train: Column) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("key", T.ArrayType(rows.schema["key"].dataType)), T.StructField("train", T.ArrayType(T.BooleanType())),
        *[T.StructField(name, T.BinaryType()) for name in ("ends", "tokens", "words", "counts")],
        T.StructField("n_train", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, offsets in text_words(batch.column(2)):
                part = batch.slice(row, len(offsets) - 1)
                train = np.asarray(part.column(1))
                ends = offsets[1:] + np.arange(1, len(offsets))
                flat = np.full(ends[-1], END, np.uint64)
                inside = np.ones(len(flat), bool)
                inside[ends - 1] = False
                flat[inside] = words
                names, tokens = np.unique(flat, return_inverse=True)
                learned = tokens[np.repeat(train, np.diff(ends, prepend=0))]
                counts = np.bincount(learned, minlength=len(names))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(i)) for i in (0, 1)]
                packed = [pack(ends, True), pack(tokens), pack(names, True), pack(counts)]
                yield pa.RecordBatch.from_arrays(
                    [*lists, *[pa.array([p], pa.binary()) for p in packed], pa.array([int(train.sum())])], names=schema.names
                )

    return rows.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


@dataclass
class Grams:
    """The distinct n-grams of a block, in the order they are asked for."""

    part: np.ndarray  # partition of the count table
    history: np.ndarray
    word: np.ndarray
    count: np.ndarray  # in the block's training documents
    below: np.ndarray  # count of the same n-gram without its first word
    below_total: np.ndarray  # and its history's total
    spread: np.ndarray


def _distinct(order: int, model: Model, history, word, train, below, below_total, history_count) -> tuple[Grams, np.ndarray]:
    """The distinct n-grams of tokens that have a history, and which of them each token is."""
    parts = np.uint64(model.orders[order].partitions)
    spread = history_count > model.spread_from()
    place = mix(history.astype(np.uint64) * np.uint64(2) + np.uint64(1))
    part = np.where(spread, mix(place ^ word.astype(np.uint64)), place) % parts
    rows = np.lexsort((word, history, part))
    h, w = history[rows], word[rows]
    first = np.ones(len(rows), bool)
    first[1:] = (h[1:] != h[:-1]) | (w[1:] != w[:-1])
    which = np.empty(len(rows), np.int64)
    which[rows] = np.cumsum(first) - 1
    at = rows[first]
    counts = np.bincount(which[train], minlength=len(at))
    return Grams(part[at].astype(np.int64), h[first], w[first], counts, below[at], below_total[at], spread[at]), which


class Block:
    """A block's tokens with all that the answers so far tell about them."""

    def __init__(self, row: dict, model: Model, answers: int):
        self.row, self.model = row, model
        self.ends = signed(row["ends"], True)
        sizes = np.diff(self.ends, prepend=0)
        local = signed(row["tokens"])
        self.train = np.repeat(np.asarray(row["train"], bool), sizes)
        self.starts = self.ends - sizes
        given = row["answer_0"]
        word, self.count = (np.concatenate([signed(a[name]) for a in given])[local] for name in ("grams", "counts"))
        self.word = word - 1
        self.known = self.count > 0
        self.log = self.base = np.log10(model.shorter(0, self.count, self.count))
        self.total = np.full(len(local), model.tokens)
        # Before the first word stands the start; a history is what ends at the token before.
        self.history = self._before(self.word, START)
        self.history = np.where(self.history == UNSEEN, UNSEEN, self.history + 1)
        self.history[self.starts] = START
        self.history_count = self._before(self.count, model.texts)
        for order in range(answers):
            self._take(order, row[f"answer_{order + 1}"])

    def _before(self, values: np.ndarray, first: int) -> np.ndarray:
        out = np.roll(values, 1)
        out[self.starts] = first
        return out

    def ask(self, order: int) -> tuple[Grams, np.ndarray, np.ndarray]:
        rows = np.flatnonzero((self.history != UNSEEN) & (self.history_count > 0))
        arrays = (self.history, self.word, self.train, self.count, self.total, self.history_count)
        return *_distinct(order, self.model, *[a[rows] for a in arrays]), rows

    def _take(self, order: int, given: list[dict]) -> None:
        asked, which, rows = self.ask(order)
        figures = self.model.orders[order]
        count, bare, gram = (
            np.concatenate([np.zeros(0, np.int64), *[signed(a[name]) for a in given or []]]) for name in ("counts", "bare", "grams")
        )
        sums = np.concatenate([np.zeros((0, DISCOUNTED + 1)), *[_sums(a["sums"]) for a in given or []]])
        if len(figures.spread):
            at = np.minimum(np.searchsorted(figures.spread, asked.history), len(figures.spread) - 1)
            spread_sums = figures.sums[at]
            bare = np.where(asked.spread, spread_sums[:, :-1].sum(axis=1) == 0, bare)
        # Where no count was discounted, one more occurrence is left for what was never seen.
        total = self.history_count[rows] + bare[which]
        new = _histories_without(asked.part, asked.history, count, asked.spread)
        weight = np.zeros((len(count), DISCOUNTED + 1))
        unseen = (count == 0) & ~asked.spread
        weight[unseen] = sums[new]
        if len(figures.spread):
            weight[asked.spread] = spread_sums[asked.spread]
        c, log = count[which], self.log.copy()
        found = c > 0
        log[rows[found]] = np.log10(figures.seen(c[found], total[found]))
        log[rows[~found]] += np.log10(figures.left(weight[which[~found]], total[~found]))
        self.log = log
        # The n-grams found here are the histories of the next order.
        grams, counts, totals = np.full(len(log), UNSEEN), np.zeros(len(log), np.int64), np.ones(len(log), np.int64)
        grams[rows], counts[rows], totals[rows] = np.where(found, gram[which], UNSEEN), c, total
        self.history, self.history_count = self._before(grams, UNSEEN), self._before(counts, 0)
        self.count, self.total = counts, totals


def _sums(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, DISCOUNTED + 1)


def _histories_without(part, history, count, spread) -> np.ndarray:
    """For each asked n-gram without a count, which of the histories of such n-grams it has."""
    rows = np.flatnonzero((count == 0) & ~spread)
    new = np.ones(len(rows), bool)
    new[1:] = (history[rows[1:]] != history[rows[:-1]]) | (part[rows[1:]] != part[rows[:-1]])
    return np.cumsum(new) - 1


# ---- the count table ---------------------------------------------------------------------------------------

_ASKED = ["history", "word", "count", "below", "below_total", "spread"]
_ANSWER = ["grams", "counts", "bare", "sums"]
_ANSWERS = "block long, part long, grams binary, counts binary, bare binary, sums binary, of_count array<long>, spread array<struct<history:long,sums:array<double>>>"


def _count_words(partitions: int):
    """Partition of the word table: adds up counts and numbers the words, frequent ones first."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        asked = [unpack(w, True) for w in rows.column("word").to_pylist()]
        names, which = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(which, np.concatenate([unpack(c) for c in rows.column("count").to_pylist()])).astype(np.int64)
        rank = np.empty(len(names), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(names))
        # Number 0 is for words without a count.
        grams = np.where(counts > 0, rank * partitions + key[0].as_py() + 1, 0)
        cuts = np.cumsum([len(a) for a in asked])[:-1]
        answers = [(pack(grams[w]), pack(counts[w]), None, None) for w in np.split(which, cuts)]
        return _answer_table(rows, key[0].as_py(), answers, [int(counts.sum()), int((counts > 0).sum())], [])

    return run


def _count_grams(order: int, model: Model, last: bool):
    """Partition of the n-gram table: adds up counts, and the sums that back-off weights need.

    The n-grams are numbered where an order follows (not ``last``) whose histories they are.
    """

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part, partitions = key[0].as_py(), model.orders[order].partitions
        asked = {n: [signed(x, n == "history") for x in rows.column(n).to_pylist()] for n in _ASKED}
        all_of = {n: np.concatenate(a) for n, a in asked.items()}
        order_of = np.lexsort((all_of["word"], all_of["history"]))
        h, w = all_of["history"][order_of], all_of["word"][order_of]
        first = np.ones(len(h), bool)
        first[1:] = (h[1:] != h[:-1]) | (w[1:] != w[:-1])
        starts = np.flatnonzero(first)
        counts = np.add.reduceat(all_of["count"][order_of], starts)
        at = order_of[starts]
        h = h[starts]
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        history = np.cumsum(new) - 1
        # Per history: how many words follow it 1, 2, ... times, and their mass under a shorter history.
        sums = np.zeros((int(history[-1]) + 1, DISCOUNTED + 1))
        low = (counts > 0) & (counts <= DISCOUNTED)
        np.add.at(sums, (history[low], counts[low] - 1), 1)
        mass = model.shorter(order, all_of["below"][at], all_of["below_total"][at])
        sums[:, -1] = np.bincount(history, np.where(counts > 0, mass, 0))
        bare = sums[:, :-1].sum(axis=1) == 0
        rank = np.empty(len(h), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(h))
        which = np.empty(len(order_of), np.int64)
        which[order_of] = np.cumsum(first) - 1
        answers = []
        for g, spread in zip(np.split(which, np.cumsum([len(a) for a in asked["history"]])[:-1]), asked["spread"]):
            c, own = counts[g], history[g]
            unseen = own[(c == 0) & (spread == 0)]
            lone = np.ones(len(unseen), bool)
            lone[1:] = unseen[1:] != unseen[:-1]
            names = 0 * c if last else rank[g] * partitions + part
            answers.append((pack(names), pack(c), pack(bare[own]), sums[unseen[lone]].tobytes()))
        spread = np.unique(history[all_of["spread"][at] > 0])
        parts = [{"history": int(h[new][i]), "sums": sums[i].tolist()} for i in spread.tolist()]
        return _answer_table(rows, part, answers, np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist(), parts)

    return run


def _answer_table(rows: pa.Table, part: int, answers: list[tuple], of_count: list[int], spread: list[dict]) -> pa.Table:
    n = len(answers)
    columns = dict(zip(_ANSWER, ([a[i] for a in answers] for i in range(len(_ANSWER)))))
    return pa.table(
        {
            "block": rows.column("block"),
            "part": pa.array([part] * n, pa.int64()),
            **{name: pa.array(values, pa.binary()) for name, values in columns.items()},
            "of_count": pa.array([of_count] + [None] * (n - 1), pa.list_(pa.int64())),
            "spread": pa.array(
                [spread] + [None] * (n - 1),
                pa.list_(pa.struct([("history", pa.int64()), ("sums", pa.list_(pa.float64()))])),
            ),
        }
    )


def _with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    given = F.array_sort(F.collect_list(F.struct("part", *_ANSWER)))
    return blocks.join(answers.groupBy("block").agg(given.alias(name)), "block", "left")


def _sum_of(answers: DataFrame, n: int) -> list[int]:
    return [v or 0 for v in answers.agg(*[F.sum(F.col("of_count")[i]) for i in range(n)]).first()]


def _ask_words(partitions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(n).to_pylist() for n in ("block", "words", "counts"))):
                words, counts = unpack(words, True), unpack(counts)
                # Ranges of the hash, so that a block's words stay in order over its answers.
                part = ((words >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
                found, starts = np.unique(part, return_index=True)
                cut = lambda values: np.split(values, starts[1:])
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(found), pa.int64()), "part": pa.array(found.astype(np.int64)),
                    "word": pa.array([pack(w, True) for w in cut(words)], pa.binary()),
                    "count": pa.array([pack(c) for c in cut(counts)], pa.binary()),
                })

    return run


def _ask_grams(order: int, model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                asked, _, _ = Block(row, model, order).ask(order)
                found, starts = np.unique(asked.part, return_index=True)
                cut = lambda name: np.split(getattr(asked, name), starts[1:]) if len(found) else []
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]] * len(found), pa.int64()), "part": pa.array(found),
                    **{n: pa.array([pack(v, n == "history") for v in cut(n)], pa.binary()) for n in _ASKED},
                })

    return run


def score(docs: DataFrame, key: str, text: str, train: Column, order: int = 2) -> DataFrame:
    """Learn from the rows where ``train`` holds, and score all rows with n-grams of up to ``order`` words.

    Returns per row: ``key``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, the log10 probabilities of the text under single
    words and under the model.
    """
    spark = docs.sparkSession
    table = lambda: scratch_dir(spark, "katz")
    # Tables of a scope are deleted when the blocks that follow from them are written.
    following = table()
    with ScratchScope(spark):
        blocks = _write(_blocks(docs, key, text, train), table())
        sizes = blocks.agg(F.sum(F.octet_length("words")), F.sum(F.octet_length("tokens")), F.sum("n_train")).first()
        # About 7 bytes are packed for a word and 2 for a token.
        partitions = 1 + (sizes[0] or 0) // (7 * PARTITION_GRAMS)
        asked = blocks.select("block", "words", "counts").mapInArrow(_ask_words(partitions), "block long, part long, word binary, count binary")
        answers = _write(asked.groupBy("part").applyInArrow(_count_words(partitions), _ANSWERS), table())
        model = Model(*_sum_of(answers, 2), sizes[2] or 0)
        blocks = _write(_with_answers(blocks.drop("words", "counts"), answers, "answer_0"), following)
    for k in range(order - 1):
        figures = Order(1 + (sizes[1] or 0) // (2 * PARTITION_GRAMS))
        model.orders.append(figures)
        asked = blocks.mapInArrow(_ask_grams(k, model), "block long, part long, " + ", ".join(f"{n} binary" for n in _ASKED))
        answers = _write(asked.groupBy("part").applyInArrow(_count_grams(k, model, k == order - 2), _ANSWERS), table())
        figures.discount = discounts(np.array(_sum_of(answers, DISCOUNTED + 3)))
        spread = answers.select(F.explode("spread").alias("s")).groupBy("s.history")
        rows = spread.agg(*[F.sum(F.col("s.sums")[i]) for i in range(DISCOUNTED + 1)]).orderBy("history").collect()
        if rows:
            figures.spread, figures.sums = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float)
        blocks = _with_answers(blocks, answers, f"answer_{k + 1}")
        if k < order - 2:
            blocks = _write(blocks, table())
    numbers = [("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")]
    kind = docs.select(key).schema[0].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("train", T.BooleanType())])
    for name, number in numbers:
        schema = schema.add(name, number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], model, order - 1)
                add = lambda values: np.add.reduceat(values, block.starts)
                made = [np.diff(block.ends, prepend=0), add(block.known.astype(np.int64)), np.full(len(block.ends), model.tokens)]
                made += [add(block.base), add(block.log)]
                keys, trained = (batch.column(n)[i].values for n in ("key", "train"))
                yield pa.RecordBatch.from_arrays([keys, trained, *map(pa.array, made)], names=schema.names)

    return blocks.mapInArrow(run, schema)
