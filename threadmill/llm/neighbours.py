"""Approximate nearest neighbours by inner product: a neighbour graph built by NN-descent.

Every vector starts with the best of the vectors dealt into the same part, once at random and once
by direction, so that small groups of close vectors meet in tables of any size.  Then neighbours of
neighbours are joined, round after round: two vectors in the list of a third are likely close,
so each list's members are compared with each other and the best new pairs improve their lists.  A
part of the lists receives each vector that it needs once.

Equal vectors are one node of the graph; results name each of them.  Otherwise a group of copies
would fill its own lists and lead nowhere else.

Queries start from their own lists and walk the graph greedily in blocks: each round fetches the neighbours of the best vectors
found so far that were not followed yet, and compares them with all queries of the block, a slice
of bounded size in each task.  The walk ends when all of the best were followed.  Scores of results are computed
in double precision on the original vectors.

Results: a vector that is null, zero or of another length than most, or that holds a null or
non-finite component, takes no part, nor does a row without id; rows that repeat an id count as
one.  Fewer candidates than asked for give fewer results.  Equal scores are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.ranking import top_n_within
from threadmill.session import cut_lineage

# Long vectors are nearest to many others, whose lists then name the same few: a list must hold more
# vectors than are asked for, as what it leaves out may be in no other list either.
NEIGHBOURS = 32
# The walk follows this many links of a vector in each direction.
LINKS = 16
ROUNDS = 3
# Vectors that the directions of the second deal are drawn from.
SAMPLE_VECTORS = 2048
PART_VECTORS = 2048
QUERY_BLOCK = 512
SLICE_VECTORS = 16_384
EXPANDED = 16
# How many of these a query follows in one round.
EXPANDED_AT_ONCE = 4
# Best new pairs that a part reports for a vector in one round.
REPORTED = 4


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``node`` and ``vector`` (doubles) of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    rows = rows.groupBy(F.col(key).cast("long").alias("node")).agg(
        F.min(F.col(vector).cast("array<double>")).alias("vector")
    )
    rows = cut_lineage(rows, "vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _best(node: np.ndarray, near: np.ndarray, score: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best different neighbours of each node."""
    order = np.lexsort((near, -score, node))
    node, near, score = node[order], near[order], score[order]
    new = np.append(True, (node[1:] != node[:-1]) | (near[1:] != near[:-1])) if len(node) else np.zeros(0, bool)
    node, near, score = node[new], near[new], score[new]
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else np.zeros(0, int)
    rank = np.arange(len(node)) - np.repeat(first, np.diff(np.append(first, len(node))))
    keep = rank < k
    return pa.table({"node": node[keep], "near": near[keep], "score": score[keep]})


_EDGE = "node long, near long, score double"
_NO_EDGES = pa.table({"node": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def _start_lists(table: pa.Table) -> pa.Table:
    """The best neighbours of every vector within its part."""
    nodes, vectors = np.asarray(table["node"]), _matrix(table["vector"])
    k = min(NEIGHBOURS, len(nodes) - 1)
    if k < 1:
        return _NO_EDGES
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(nodes)), k)
    return _best(nodes[rows], nodes[best.ravel()], scores[rows, best.ravel()], k)


def _join_lists(lists: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compare the members of each list with each other; the best new pairs that improve a list."""
    if not len(lists) or not len(vectors):
        return _NO_EDGES
    nodes, matrix = np.asarray(vectors["node"]), _matrix(vectors["vector"])
    order = np.argsort(nodes)
    near = vectors["known"].combine_chunks()
    near = pa.concat_arrays(near.chunks) if isinstance(near, pa.ChunkedArray) else near
    sizes = np.asarray(near.value_lengths())
    # The places in ``nodes`` of the vectors that each list holds already; those not here have the last place.
    known = np.full((len(nodes), NEIGHBOURS), len(nodes))
    held = np.asarray(near.flatten())
    at = np.minimum(np.searchsorted(nodes[order], held), len(nodes) - 1)
    known[np.arange(NEIGHBOURS) < sizes[:, None]] = np.where(nodes[order][at] == held, at, len(nodes))
    nodes, matrix, worst, known = nodes[order], matrix[order], np.asarray(vectors["worst"])[order], known[order]
    owner = np.asarray(lists["owner"])
    order = np.argsort(owner, kind="stable")
    member = np.searchsorted(nodes, np.asarray(lists["node"])[order])
    starts = np.flatnonzero(np.append(True, np.diff(owner[order]) != 0))
    column, found = np.full(len(nodes) + 1, -1), []
    for group in np.split(member, starts[1:]):
        scores = np.full((len(group), len(group) + 1), -np.inf)  # the last column is for vectors outside the group
        scores[:, :-1] = matrix[group] @ matrix[group].T
        np.fill_diagonal(scores, -np.inf)
        column[group] = np.arange(len(group))
        np.put_along_axis(scores, column[known[group]] % (len(group) + 1), -np.inf, axis=1)
        column[group] = -1
        best = np.argpartition(-scores, min(REPORTED, len(group)) - 1, axis=1)[:, :REPORTED]
        score = np.take_along_axis(scores, best, axis=1)
        i, j = np.nonzero(score > worst[group][:, None])
        found.append((group[i], group[best[i, j]], score[i, j]))
    a, b, score = (np.concatenate(c) for c in zip(*found, strict=True))
    return _best(nodes[a], nodes[b], score, REPORTED)


def _dealt_by_direction(vectors: DataFrame, parts: int) -> DataFrame:
    """Deal vectors that point the same way into one ``part``, of about ``PART_VECTORS`` at most."""
    sample = vectors.orderBy(F.xxhash64(F.lit(2), "node")).limit(SAMPLE_VECTORS).toPandas()["vector"]
    sample = np.stack(sample.to_numpy())
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    bits = min(len(sample) // 2, max(1, (parts - 1).bit_length()))
    planes = (sample[:bits] - sample[bits : 2 * bits]).T
    middle = np.median(sample @ planes, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = _matrix(pa.chunked_array([batch.column("vector")]))
            sides = matrix @ planes > middle * np.linalg.norm(matrix, axis=1, keepdims=True)
            yield batch.append_column("side", pa.array(sides @ (1 << np.arange(bits))))

    sided = vectors.select("node", "vector").mapInArrow(run, "node long, vector array<double>, side long")
    sided = cut_lineage(sided, "vectors")
    # A side may hold most vectors: it is dealt on at random.
    sizes = sided.groupBy("side").agg(F.ceil(F.count("*") / PART_VECTORS).alias("shares"))
    share = F.pmod(F.xxhash64("node"), F.col("shares"))
    return sided.join(F.broadcast(sizes), "side").select("node", "vector", F.struct("side", share.alias("share")).alias("part"))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different vector once, under the smallest of its ids."""
    return vectors.groupBy("vector").agg(F.min("node").alias("node")).select("node", "vector")


def neighbour_graph(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The neighbour lists of all different vectors: ``node``, ``near``, ``score``."""
    vectors = cut_lineage(distinct_vectors(vectors), "vectors")
    parts = max(1, vectors.count() // PART_VECTORS)
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(parts)).alias("part")
    best_of = lambda pairs: top_n_within(
        pairs.groupBy("node", "near").agg(F.max("score").alias("score")), ["node"], [F.desc("score"), F.col("near")], NEIGHBOURS
    ).drop("rank")
    start = vectors.withColumn("part", part("node")).groupBy("part").applyInArrow(_start_lists, _EDGE)
    if parts > 1:
        start = best_of(start.union(_dealt_by_direction(vectors, parts).groupBy("part").applyInArrow(_start_lists, _EDGE)))
    graph = cut_lineage(start, "neighbours")
    for _ in range(rounds if parts > 1 else 0):
        held = graph.groupBy("node").agg(
            F.when(F.count("*") >= NEIGHBOURS, F.min("score")).otherwise(float("-inf")).alias("worst"),
            F.collect_list("near").alias("known"),
        )
        lists = cut_lineage(_links(graph).select(part("node"), F.col("node").alias("owner"), F.col("near").alias("node")), "neighbours")
        needed = lists.select("part", "node").distinct().join(vectors.join(held, "node"), "node")
        needed = needed.toDF(*needed.columns)  # columns of its own, apart from those of ``lists``
        better = lists.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(_join_lists, _EDGE)
        graph = cut_lineage(best_of(graph.unionByName(better)), "neighbours")
    return graph


def _links(graph: DataFrame) -> DataFrame:
    """The best links of each vector in both directions; a vector in many lists leads back to the nearest of them."""
    ahead = top_n_within(graph, ["node"], [F.desc("score"), F.col("near")], LINKS).select("node", "near")
    back = top_n_within(graph, ["near"], [F.desc("score"), F.col("node")], LINKS)
    return ahead.union(back.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct()


def _compare(k: int):
    """Compare the queries of a block with a slice of the vectors fetched for it; the best ``k`` of each."""

    def run(queries: pa.Table, fetched: pa.Table) -> pa.Table:
        if not len(queries) or not len(fetched):
            return _NO_EDGES
        asked, wanted = np.asarray(queries["node"]), _matrix(queries["vector"])
        nodes, matrix = np.asarray(fetched["node"]), _matrix(fetched["vector"])
        found = []
        for query, vector in zip(asked, wanted, strict=True):
            rough = matrix @ vector
            # Equal vectors may differ in the last bits here: keep all within rounding.
            least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            slack = 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else 0.0
            near = np.flatnonzero(rough >= least - slack)
            found.append((np.full(len(near), query), nodes[near], (matrix[near] * vector).sum(axis=1)))
        return _best(*(np.concatenate(c) for c in zip(*found, strict=True)), k)

    return run


def search(vectors: DataFrame, graph: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors found for each query, a row of ``vectors`` itself.

    Returns ``node``, ``near``, ``score`` and ``rank`` from 1.
    """
    # The first copies of each vector: no list of results needs more, the query itself left out.
    copies = top_n_within(vectors.select("node", "vector"), ["vector"], [F.col("node")], k + 1)
    copies = copies.select("node", F.min("node").over(Window.partitionBy("vector")).alias("first"))
    vectors = cut_lineage(distinct_vectors(vectors), "vectors")
    wanted = queries.select(F.col("node").alias("query"), "vector").join(vectors, "vector")
    wanted = cut_lineage(wanted.select("query", "node", "vector"), "walk")
    asked = wanted.select("node", "vector").dropDuplicates(["node"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    asked = cut_lineage(asked.withColumn("block", block), "walk")
    kept = max(k + 1, EXPANDED)
    links = cut_lineage(_links(graph), "neighbours")
    frontier = asked.select("block", "node")
    followed = fetched_before = found = None
    while not frontier.isEmpty():
        reached = frontier.join(links, "node").select("block", F.col("near").alias("node")).distinct()
        # The neighbours' neighbours too: lists of scattered vectors lead on by chance only.
        further = reached.join(links, "node").select("block", F.col("near").alias("node"))
        reached = reached.union(further).distinct()
        if fetched_before is None:
            own = asked.join(graph, "node").select("block", F.col("near").alias("node"))
            reached = reached.union(own).union(asked.select("block", "node")).distinct()
        else:
            reached = reached.join(fetched_before, ["block", "node"], "left_anti")
        reached = cut_lineage(reached, "walk")
        most = reached.groupBy("block").count().agg(F.max("count")).first()[0]
        if most:
            slices = -(-most // SLICE_VECTORS)
            spread = asked.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
            fetched = reached.join(vectors, "node").withColumn("slice", F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(slices)))
            near = spread.groupBy("block", "slice").cogroup(fetched.groupBy("block", "slice")).applyInArrow(_compare(kept), _EDGE)
            near = near if found is None else near.unionByName(found.drop("rank"))
            found = cut_lineage(top_n_within(near, ["node"], [F.desc("score"), F.col("near")], kept), "walk")
            fetched_before = reached if fetched_before is None else cut_lineage(fetched_before.union(reached), "walk")
        if found is None:
            break
        followed = frontier if followed is None else cut_lineage(followed.union(frontier), "walk")
        best = found.where(F.col("rank") <= EXPANDED).select(
            block.alias("block"), F.col("node").alias("query"), F.col("near").alias("node"), F.col("rank").alias("place")
        )
        best = best.join(followed, ["block", "node"], "left_anti")
        best = top_n_within(best, ["query"], [F.col("place")], EXPANDED_AT_ONCE)
        frontier = cut_lineage(best.select("block", "node").distinct(), "walk")
    if found is None:
        return graph.withColumn("rank", F.lit(0)).where("false")
    found = found.select("node", F.col("near").alias("first"), "score").join(copies.withColumnRenamed("node", "near"), "first")
    found = wanted.select("query", "node").join(found, "node").where("query <> near")
    return top_n_within(found.select(F.col("query").alias("node"), "near", "score"), ["node"], [F.desc("score"), F.col("near")], k)
