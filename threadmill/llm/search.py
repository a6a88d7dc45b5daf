"""Exact BM25 top-k search with an inverted index and block-max WAND pruning.

Documents are dealt into shards.  A shard's index lists, for every term, the documents that hold
it in order, cut into blocks of neighbouring documents with the highest term score of each
block.  For a query the block maxima of its terms add up to a bound for each block; blocks are
scored from the highest bound down and the search ends when no bound reaches the k-th best score
so far, so postings of weak blocks are never scored and no result is lost.  Document counts and
the mean length are taken over all shards first, which makes the scores of shards comparable and
their merged top k exact.

The queries' terms are a table.  Each shard has one task, which holds the shard and lets all
queries pass by, so the number of queries is bounded by no one's memory.

Results: terms are white-space separated words with A-Z lower-cased.  Documents that share no
term with a query are not results; null and empty texts match nothing but count as documents.
Equal scores are ordered by document id, a null id last; repeated rows are documents of their
own.  Queries that repeat in id and text count as one, and those with one id and different texts
have a list each.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.encoding import gather
from threadmill.llm.words import text_words
from threadmill.operators.ranking import global_row_number, top_n_within
from threadmill.session import cut_lineage

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 4_096
SHARD_WORDS = 8 << 20
BLOCK_DOCUMENTS = 64
BLOCKS_AT_ONCE = 16

_SHARD = "name long, docs long, words long, ids binary, known binary, lengths binary, terms binary, counts binary, places binary, tfs binary"


def _text_terms(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text of a block, sorted by term: term, text, and how often it occurs."""
    terms, at = np.unique(words, return_inverse=True)
    key, counts = np.unique(at << 32 | np.repeat(np.arange(len(ends) - 1), np.diff(ends)), return_counts=True)
    return terms[key >> 32], key & 0xFFFFFFFF, counts


def query_terms(df: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct terms of each query: ``query_id``, ``query`` (a hash of its text), ``term``, ``repeats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, ends in text_words(batch.column(2)):
                terms, texts, counts = _text_terms(words, ends)
                at = pa.array(texts + row)
                columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(terms.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "query", "term", "repeats"])

    rows = df.select(F.col(key).cast("long"), text).distinct().select(key, F.xxhash64(text), text)
    return rows.mapInArrow(run, "query_id long, query long, term long, repeats long")


def build_index(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per shard with the postings of all its documents."""

    def shard(name: int, ids: list, lengths: list, postings: list) -> pa.RecordBatch:
        terms, places, tfs = (np.concatenate(c) for c in zip(*postings, strict=True))
        order = np.argsort(terms, kind="stable")  # a term's documents stay in order
        term, counts = np.unique(terms, return_counts=True)
        columns = {
            "name": name,
            "docs": len(ids),
            "words": int(np.sum(lengths)),
            "ids": np.array([i or 0 for i in ids], np.int64).tobytes(),
            "known": np.array([i is not None for i in ids], bool).tobytes(),
            "lengths": np.array(lengths, np.int64).tobytes(),
            "terms": term.tobytes(),
            "counts": counts.astype(np.int64).tobytes(),
            "places": places[order].astype(np.uint32).tobytes(),
            "tfs": tfs[order].astype(np.uint32).tobytes(),
        }
        return pa.RecordBatch.from_pylist([columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        ids, lengths, postings, held = [], [], [], 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, words, ends in text_words(batch.column(1)):
                terms, texts, tfs = _text_terms(words, ends)
                postings.append((terms, texts + len(ids), tfs))
                ids += names[row : row + len(ends) - 1]
                lengths += np.diff(ends).tolist()
                held += len(words)
                if len(ids) >= SHARD_DOCUMENTS or held >= SHARD_WORDS:
                    yield shard(name, ids, lengths, postings)
                    name += 1
                    ids, lengths, postings, held = [], [], [], 0
        if ids:
            yield shard(name, ids, lengths, postings)

    return df.select(F.col(doc_id).cast("long"), text).mapInArrow(run, _SHARD)


class Shard:
    """The postings of one shard with their scores, before the terms' weights, and block maxima."""

    def __init__(self, row: dict, mean_length: float):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.known = read("ids", np.int64), read("known", bool)
        self.terms, counts = read("terms", np.uint64), read("counts", np.int64)
        self.places, tfs = read("places", np.uint32).astype(np.int64), read("tfs", np.uint32)
        norm = K1 * (1 - B + B * read("lengths", np.int64) / max(mean_length, 1e-9))
        self.scores = tfs * (K1 + 1) / (tfs + norm[self.places])
        key = np.repeat(np.arange(len(counts)), counts) << 32 | self.places // BLOCK_DOCUMENTS
        self.run_starts = np.flatnonzero(np.diff(key, prepend=-1))
        self.run_counts = np.diff(np.append(self.run_starts, len(key)))
        self.run_blocks = key[self.run_starts] & 0xFFFFFFFF
        self.maxima = np.maximum.reduceat(self.scores, self.run_starts) if len(key) else np.zeros(0)
        self.term_runs = np.searchsorted(key[self.run_starts] >> 32, np.arange(len(counts) + 1))

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and scores of the k best documents for a query's terms and their weights."""
        at = np.searchsorted(self.terms, terms)
        held = at < len(self.terms)
        held[held] = self.terms[at[held]] == terms[held]
        at, weights = at[held], weights[held]
        if not len(at):
            return np.zeros(0, np.int64), np.zeros(0)
        begin, count = self.term_runs[at], self.term_runs[at + 1] - self.term_runs[at]
        runs = gather(np.arange(len(self.run_starts)), begin, count)
        weight = np.repeat(weights, count)
        bounds = np.bincount(self.run_blocks[runs], self.maxima[runs] * weight)
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        by_block = np.argsort(self.run_blocks[runs], kind="stable")
        runs, weight = runs[by_block], weight[by_block]
        ends = np.searchsorted(self.run_blocks[runs], np.arange(len(bounds) + 1))
        places, scores, threshold = np.zeros(0, np.int64), np.zeros(0), 0.0
        for first in range(0, len(order), BLOCKS_AT_ONCE):
            blocks = order[first : first + BLOCKS_AT_ONCE]
            # Bounds are sums in another order than scores: allow for rounding.
            blocks = blocks[bounds[blocks] * (1 + 1e-9) >= threshold]
            if not len(blocks):
                break
            mine = gather(np.arange(len(runs)), ends[blocks], ends[blocks + 1] - ends[blocks])
            mine = mine[np.argsort(runs[mine], kind="stable")]  # terms in one order for every document
            counts = self.run_counts[runs[mine]]
            postings = gather(np.arange(len(self.places)), self.run_starts[runs[mine]], counts)
            sums = np.bincount(self.places[postings], self.scores[postings] * np.repeat(weight[mine], counts))
            found = np.flatnonzero(sums)  # weights are above zero
            places, scores = np.append(places, found), np.append(scores, sums[found])
            best = np.lexsort((self.ids[places], ~self.known[places], -scores))[:k]
            places, scores = places[best], scores[best]
            threshold = scores[-1] if len(scores) == k else 0.0
        return places, scores


def search(
    df: DataFrame, queries: DataFrame, k: int, query_id: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of ``df`` for each query text: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has a column ``query_id`` and a text under the same name as the documents'.
    """
    index = cut_lineage(build_index(df, doc_id, text), "search-index")
    total = index.agg(F.count("*").alias("shards"), F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    shards, n, mean_length = total["shards"], total["docs"] or 0, (total["words"] or 0) / max(1, total["docs"] or 0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_pydict(
                    {"term": np.frombuffer(held, np.int64), "n": np.frombuffer(counts, np.int64)}
                )

    held = index.select("terms", "counts").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.col("repeats") * F.log1p((n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = query_terms(queries, query_id, text).join(held, "term").groupBy("query_id", "query")
    asked = cut_lineage(asked.agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("asked")), "search-queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            if shard is None:  # the shard's row comes first
                shard = Shard(batch.slice(0, 1).to_pylist()[0], mean_length)
                batch = batch.slice(1)
            lists, found = batch.column("asked"), []
            ends = np.asarray(lists.offsets)
            terms, weights = (np.asarray(lists.values.field(i)) for i in range(2))
            for i in range(len(lists)):
                mine = slice(ends[i], ends[i + 1])
                places, scores = shard.top(terms[mine].view(np.uint64), weights[mine], k)
                found.append((np.full(len(places), i), places, scores))
            if found:
                rows, places, scores = (np.concatenate(c) for c in zip(*found, strict=True))
                ids = pa.array(shard.ids[places], mask=~shard.known[places])
                columns = [batch.column(c).take(pa.array(rows)) for c in ("query_id", "query")]
                yield pa.RecordBatch.from_arrays([*columns, ids, pa.array(scores)], names=["query_id", "query", "doc_id", "score"])

    # Every shard meets every query in a task of its own.
    numbers = global_row_number(index.select("name"), ["name"], "shard")
    numbered = index.join(F.broadcast(numbers), "name").withColumn("shard", (F.col("shard") - 1).cast("int"))
    copies = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))))
    met = numbered.unionByName(copies, allowMissingColumns=True).where(F.lit(shards > 0))
    met = met.repartitionById(max(1, shards), "shard").sortWithinPartitions(F.col("docs").isNull())
    found = met.mapInArrow(run, "query_id long, query long, doc_id long, score double")
    best = top_n_within(found, ["query_id", "query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    return best.select("query_id", "rank", "doc_id", "score")
