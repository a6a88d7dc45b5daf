"""Exact Jaccard join of documents on word n-grams by pivots and triangle-inequality windows.

Documents with equal n-gram sets are one node.  Jaccard distance is a metric, so a pivot document
decides for many others at once.  Inside a region, every member is compared with the pivot:

* members within the join distance of the pivot are linked through it, and need no comparison
  among themselves to be in one class;
* a member near the pivot and one far from it can only be linked if their distances to the pivot
  differ by no more than the join distance.  Near members outside this window are done;
* the rest of the region, with the near members in the window, is joined again in the same way
  with more pivots, until its members are all in one class or all compared.

Natural texts are almost all at distance one from each other, where pivots alone cannot tell
them apart and every document would fall into every region's window.  The first regions are
therefore made around shared n-grams: of any two documents that link, both hold a common n-gram
among their first few in one global order, so each document joins the regions of these only.
The order goes by how many documents hold an n-gram, rarest first, so that a passage which many
unlike documents share makes no region; n-grams of one document make none either.  To count them,
documents are held in blocks that send short fingerprints of their n-grams, packed, to the
partitions that add them up.  Equal fingerprints make counts too high, which affects the cost alone.

Results: null texts and texts without words have an empty set and link with nothing; fewer words
than ``n`` make one n-gram; repeated rows are nodes of their own rows' sets like all copies.  A
null document id counts in no component's smallest id.  Extra columns are ignored.  Sets and
n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.components import connected_components
from threadmill.llm.packed import DELETE_SHUFFLES, pack, settings, signed, unpack
from threadmill.llm.words import mix, text_words
from threadmill.operators.ranking import top_n_within
from threadmill.session import cut_lineage

# Bits of an n-gram's hash that are dropped to count it; 40 are left.
FINGERPRINT_SHIFT = np.uint64(24)
# Fingerprints that a counting partition gets from all blocks, about.
PARTITION_GRAMS = 2_000_000
# Texts are compared a bounded number at once.
JOIN_SETTINGS = DELETE_SHUFFLES | {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
PIVOTS_PER_ROUND = 8


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, words, ends in text_words(texts):
        yield from word_gram_sets(words, ends, n)


def word_gram_sets(words: np.ndarray, ends: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The same for texts given by their word hashes; text i has the words ``ends[i]`` to ``ends[i + 1]``."""
    grams = words
    for j in range(1, n):
        grams = mix(grams[: len(words) - j] * np.uint64(0x9E3779B97F4A7C15) + words[j:])
    for start, length in zip(ends[:-1].tolist(), np.diff(ends).tolist()):
        if length >= n:
            yield np.unique(grams[start : start + length - n + 1])
        elif length:
            whole = words[start : start + 1]
            for j in range(1, length):
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + words[start + j])
            yield whole
        else:
            yield words[:0]


def node_of(grams: np.ndarray) -> int:
    """A 64-bit name of a set of n-grams."""
    total = mix(grams ^ np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(total.reshape(1)).view(np.int64)[0])


def odd_buckets(grams: np.ndarray) -> np.ndarray:
    """A bit for each hash bucket: whether it holds an odd number of the n-grams, 64 bits in a number.

    There are at least as many buckets as n-grams, and the number of buckets is a power of two.
    """
    buckets = max(64, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def document_nodes(df: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    """Each row's ``doc_id``, text hash, ``node`` and set ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(node_of(s) if len(s) else None, len(s)) for s in gram_sets(batch.column(2), n)]
            nodes, sizes = (pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), nodes, sizes], names=["doc_id", "hash", "node", "size"])

    rows = df.select(F.col(doc_id).cast("long"), F.coalesce(F.xxhash64(text), F.lit(0)), text)
    return cut_lineage(rows.mapInArrow(run, "doc_id long, hash long, node long, size long"), "similarity-sets")


def _gram_blocks(df: DataFrame, text: str, n: int) -> DataFrame:
    """Blocks of the distinct sets' words, and of the fingerprints of their n-grams with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, words, ends in text_words(batch.column(0)):
                nodes, parts, sets = [], [], []
                for i, grams in enumerate(word_gram_sets(words, ends, n)):
                    node = node_of(grams) if len(grams) else None
                    if node is not None and node not in seen:
                        seen.add(node)
                        nodes.append(node)
                        parts.append(words[ends[i] : ends[i + 1]])
                        sets.append(grams)
                if not nodes:
                    continue
                names, tokens = np.unique(np.concatenate(parts), return_inverse=True)
                prints, counts = np.unique(np.concatenate(sets) >> FINGERPRINT_SHIFT, return_counts=True)
                packed = [pack(np.cumsum([len(p) for p in parts]), True), pack(tokens), pack(names, True), pack(prints, True), pack(counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes], pa.list_(pa.int64())), *[pa.array([p], pa.binary()) for p in packed], pa.array([len(prints)])],
                    names=["nodes", "ends", "tokens", "words", "prints", "counts", "n_prints"],
                )

    schema = "nodes array<long>, ends binary, tokens binary, words binary, prints binary, counts binary, n_prints long"
    return df.select(text).mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


def _gram_counts(blocks: DataFrame, partitions: int) -> DataFrame:
    """For each block, in how many sets of all blocks the n-grams behind its fingerprints are: ``block``, ``part``, ``held``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, prints, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                prints, counts = unpack(prints, True), unpack(counts)
                # Ranges of the fingerprint, so that the answers follow each other in a block's order.
                part = ((prints >> np.uint64(8)) * np.uint64(partitions)) >> np.uint64(32)
                found, starts = np.unique(part, return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(found), pa.int64()),
                    "part": pa.array(found.astype(np.int64)),
                    "prints": pa.array([pack(x, True) for x in np.split(prints, starts[1:])], pa.binary()),
                    "counts": pa.array([pack(x) for x in np.split(counts, starts[1:])], pa.binary()),
                })

    def add_up(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        asked = [unpack(x, True) for x in rows.column("prints").to_pylist()]
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        held = np.bincount(which, np.concatenate([unpack(x) for x in rows.column("counts").to_pylist()])).astype(np.int64)
        answers = np.split(held[which], np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "held": pa.array([pack(a) for a in answers], pa.binary())})

    asked = blocks.select("block", "prints", "counts").mapInArrow(ask, "block long, part long, prints binary, counts binary")
    return asked.groupBy("part").applyInArrow(add_up, "block long, part long, held binary")


def region_members(df: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """The regions that each node joins: ``region`` (a shared n-gram), ``node``, ``size``, and the n-gram's ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                words = unpack(row["words"], True)[signed(row["tokens"])]
                ends = np.concatenate([[0], signed(row["ends"], True)])
                sets = list(word_gram_sets(words, ends, n))
                held = np.concatenate([signed(part["held"]) for part in row["answers"]])
                prints = np.unique(np.concatenate(sets) >> FINGERPRINT_SHIFT)
                regions, places = [], []
                for grams in sets:
                    times = held[np.searchsorted(prints, grams >> FINGERPRINT_SHIFT)]
                    # A partner shares at least this share of the set, so one of these at least.
                    first = len(grams) - -(-percent * len(grams) // 100) + 1
                    order = np.lexsort((grams, times))[:first]
                    shared = np.flatnonzero(times[order] > 1)
                    regions.append(grams[order[shared]])
                    places.append(shared)
                counts = [len(r) for r in regions]
                columns = [np.concatenate(regions).view(np.int64), np.repeat(row["nodes"], counts), np.repeat([len(g) for g in sets], counts)]
                columns.append(np.concatenate(places))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["region", "node", "size", "place"])

    blocks = cut_lineage(_gram_blocks(df, text, n), "similarity-blocks")
    partitions = 1 + (blocks.agg(F.sum("n_prints")).first()[0] or 0) // PARTITION_GRAMS
    counts = cut_lineage(_gram_counts(blocks, partitions), "similarity-counts")
    answers = counts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "held"))).alias("answers"))
    whole = blocks.select("block", "nodes", "ends", "tokens", "words").join(answers, "block")
    # Copies of a text may lie in several tasks.
    return whole.mapInArrow(run, "region long, node long, size long, place long").distinct()


def _different_buckets(a: Column, b: Column) -> Column:
    """In how many buckets ``odd_buckets`` of two sets differ: at least so many n-grams are in one set only.

    Sets that may link need bucket numbers at most a factor of two apart; the longer row is folded.
    """
    half = lambda x, at: F.slice(x, at, F.greatest(F.size(x) / 2, F.lit(1)).cast("int"))
    fold = lambda x: F.zip_with(half(x, F.lit(1)), half(x, (F.size(x) / 2 + 1).cast("int")), lambda p, q: p.bitwiseXOR(q))
    a, b = F.when(F.size(a) > F.size(b), fold(a)).otherwise(a), F.when(F.size(b) > F.size(a), fold(b)).otherwise(b)
    return F.aggregate(F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda x, y: x + y)


def compare(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Set comparison of node pairs ``a``, ``b``: adds ``common`` and ``all``.

    The sets' bucket bits bound their similarity from above.  Pairs that cannot link by this bound
    keep it as their ratio of ``common`` to ``all``; for all others the texts are compared exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.asarray(batch.column(i)) for i in range(2))
            sets = {}
            for nodes, column in ((a, 2), (b, 3)):
                names, first = np.unique(nodes, return_index=True)
                new = [(x, i) for x, i in zip(names.tolist(), first.tolist(), strict=True) if x not in sets]
                found = gram_sets(batch.column(column).take(pa.array([i for _, i in new], pa.int64())), n)
                sets.update(zip((x for x, _ in new), found, strict=True))
            common = [len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
            sizes = [len(sets[x]) + len(sets[y]) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
            common = np.array(common, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common), pa.array(np.array(sizes, np.int64) - common)],
                names=["a", "b", "common", "all"],
            )

    bits = lambda name: texts.select(F.col("node").alias(name), F.struct("size", "odd").alias(f"set_{name}"))
    bounded = pairs.join(bits("a"), "a").join(bits("b"), "b")
    bounded = bounded.withColumn("differ", _different_buckets(F.col("set_a.odd"), F.col("set_b.odd")))
    sizes = F.col("set_a.size") + F.col("set_b.size")
    # Twice the greatest possible intersection and twice the least possible union.
    bounded = bounded.select("a", "b", (sizes - F.col("differ")).alias("common"), (sizes + F.col("differ")).alias("all"))
    bounded = cut_lineage(bounded, "similarity-bounds")
    may_link = 100 * F.col("common") >= percent * F.col("all")
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    joined = bounded.where(may_link).select("a", "b").join(side("a"), "a").join(side("b"), "b")
    exact = joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, common long, all long")
    return exact.unionByName(bounded.where(~may_link))


def _node_texts(df: DataFrame, docs: DataFrame, nodes: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    """One text of each of the given nodes, with its set's ``size`` and ``odd_buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, odd = [], []
            for grams in gram_sets(batch.column(1), n):
                sizes.append(len(grams))
                odd.append(odd_buckets(grams))
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(odd, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "text", "size", "odd"])

    place = docs.where("node is not null").groupBy("node").agg(F.min(F.struct("hash", "doc_id")).alias("p"))
    place = place.join(nodes, "node").select("node", F.col("p.hash").alias("_hash"), F.col("p.doc_id").alias("_id"))
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    same = (F.xxhash64("text") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    found = rows.join(place, same).select("node", "text")
    return found.mapInArrow(run, "node long, text string, size long, odd array<long>")


def _with_partners(members: DataFrame, percent: int) -> DataFrame:
    """The members of regions that some other member may link with, by size and place.

    What stands behind the region's n-gram must reach the least that the two sets need in common,
    which is least for a small partner.  Partners are at most one class of sizes away.
    """
    classed = members.withColumn("class", F.floor(F.log(F.col("size").cast("double")) / -math.log(percent / 100)))
    least = classed.groupBy("region", "class").agg(F.min("size").alias("least"))
    near = least.select("region", F.explode(F.array(*[F.col("class") + d for d in (-1, 0, 1)])).alias("class"), "least")
    near = near.groupBy("region", "class").agg(F.min("least").alias("least"))
    reaches = (100 + percent) * (F.col("size") - F.col("place")) >= percent * (F.col("size") + F.col("least"))
    return classed.join(near, ["region", "class"]).where(reaches).select("region", "node", "size", "place")


def similar_classes(
    df: DataFrame, docs: DataFrame, doc_id: str, text: str, n: int, percent: int
) -> DataFrame:
    """The class of every node that links with another: ``node``, ``label``."""
    members = region_members(df, text, n, percent)
    # A document with few n-grams before the shared one has little of its own and is close to many
    # others: such documents are the pivots.
    pivot = F.min(F.struct("place", "node", "size"))
    in_region = Window.partitionBy("region")
    regions = members.withColumns({"pivot": pivot.over(in_region), "members": F.count("*").over(in_region)})
    regions = regions.where("members > 1 and node <> pivot.node").select(
        "region",
        "node",
        "size",
        "place",
        F.col("pivot.node").alias("pivot"),
        F.col("pivot.size").alias("pivot_size"),
        F.col("pivot.place").alias("pivot_place"),
        "members",
        F.lit(False).alias("linked"),
    )
    # Where the region's n-gram is the first that two sets share, they have no more in common than
    # what stands behind it.  Every pair that links passes this in the region of its first one.
    behind = F.least(F.col("size") - F.col("place"), F.col("pivot_size") - F.col("pivot_place"))
    possible = (100 + percent) * behind >= percent * (F.col("size") + F.col("pivot_size"))
    tried = cut_lineage(regions, "similarity-regions")
    nodes = tried.select("node").union(tried.select("pivot")).distinct()
    texts = cut_lineage(_node_texts(df, docs, nodes, doc_id, text, n), "similarity-texts")
    rest = tried.where("members > 2").select("region", "node", "size", "place")
    used = tried.select("region", F.col("pivot").alias("node"))
    links, pivots, reach = None, PIVOTS_PER_ROUND, 1 - percent / 100
    while True:
        pair = [F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")]
        small, large = F.least("size", "pivot_size"), F.greatest("size", "pivot_size")
        # Sets of too different sizes cannot link; their sizes bound the distance from below.
        comparable = possible & (100 * small >= percent * large) & ~F.col("linked")
        compared = cut_lineage(compare(tried.where(comparable).select(*pair).distinct(), texts, n, percent), "similarity-pairs")
        near = F.coalesce(100 * F.col("common") >= percent * F.col("all"), F.lit(False))
        found = compared.where(near).select("a", "b")
        if links is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = cut_lineage(connected_components(links), "similarity-labels")
        # A region is decided when all its members are in one class.
        label = F.coalesce("label", "node")
        classes = rest.join(labels, "node", "left").groupBy("region").agg(F.min(label).alias("low"), F.max(label).alias("high"))
        rest = cut_lineage(rest.join(classes.where("low <> high").select("region"), "region"), "similarity-regions")
        if rest.isEmpty():
            return labels
        distance = F.coalesce(1 - F.col("common") / F.col("all"), 1 - small / large)
        measured = tried.join(rest.select("region").distinct(), "region").withColumns({"a": pair[0], "b": pair[1]})
        measured = measured.join(compared.distinct(), ["a", "b"], "left").withColumns({"near": near, "distance": distance})
        measured = cut_lineage(measured.select("region", "node", "pivot", "near", "distance", "linked"), "similarity-regions")
        # Members of the pivot's own class need no comparison with those near the pivot.
        far = measured.where("not near and not linked").groupBy("region", "pivot").agg(F.min("distance").alias("far"))
        outside = F.col("far").isNull() | (F.col("distance") < F.col("far") - reach - 1e-9)
        # A member that was not compared may be as close to the pivot as the window reaches.
        complete = measured.groupBy("region", "pivot").count().join(
            rest.groupBy("region").agg(F.count("*").alias("members")), "region"
        )
        complete = complete.where("count >= members - 1").select("region", "pivot")
        done = measured.where("near").join(complete, ["region", "pivot"]).join(far, ["region", "pivot"], "left")
        done = done.where(outside).select("region", "node")
        rest = rest.join(done.union(used).distinct(), ["region", "node"], "left_anti")
        rest = cut_lineage(_with_partners(rest, percent), "similarity-regions")
        rest = rest.join(labels, "node", "left").withColumn("class", F.coalesce("label", "node"))
        # Links inside a region's largest class are not needed: only its other members are pivots.
        sizes = rest.groupBy("region", "class").count().groupBy("region")
        sizes = sizes.agg(F.sum("count").alias("members"), F.max(F.struct("count", "class")).alias("most"))
        largest = sizes.select("region", F.col("most.class").alias("largest"), (F.col("members") - F.col("most.count")).alias("others"))
        rest = cut_lineage(rest.join(largest.where("others > 0"), "region"), "similarity-regions")
        if rest.isEmpty():
            return labels
        # Members without a link come first: once they are compared, the others are often one class.
        order = [F.col("label").isNotNull(), F.col("place"), F.col("node")]
        chosen = top_n_within(rest.where("class <> largest"), ["region"], order, pivots).select(
            "region",
            F.col("node").alias("pivot"),
            F.col("class").alias("pivot_class"),
            F.col("size").alias("pivot_size"),
            F.col("place").alias("pivot_place"),
        )
        used = chosen.select("region", F.col("pivot").alias("node"))
        tried = rest.join(chosen, "region").where(F.col("node") != F.col("pivot")).where(possible)
        # With all of them as pivots, this round compares every pair of unlike class.
        last = F.col("others") <= pivots
        tried = tried.withColumn("linked", F.col("class") == F.col("pivot_class")).where(~(last & F.col("linked")))
        tried = cut_lineage(tried.drop("label", "class", "pivot_class", "largest", "others"), "similarity-regions")
        rest = rest.where(~last).drop("label", "class", "largest", "others")
        pivots *= PIVOTS_PER_ROUND


def join_similar(
    df: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``n``-word grams have at least ``percent`` percent in
    common; ``component_id`` is the smallest document id that links reach, itself included.  Links
    inside a component are not listed: many of its pairs are never compared, so the number of links
    of a document is not known.
    """
    with settings(df.sparkSession, JOIN_SETTINGS):
        docs = document_nodes(df, doc_id, text, n)
        labels = similar_classes(df, docs, doc_id, text, n, percent)
    labelled = docs.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(classes, "label", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
