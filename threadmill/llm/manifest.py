"""A Merkle manifest of a table of documents: one digest that vouches for every row.

Each document is a leaf.  Per group (say, a language) the leaves are ordered by key, and every
``ARITY`` consecutive nodes become one, level by level, until one is left; the groups' last
nodes then form a tree of the same kind, whose last node is the root.  A node is the SHA-256 of
its children's digests, as hexadecimal text, one after another.

Proofs are made as octopus multiproofs: leaves are handled in ranges, each range asks once for
the smallest set of nodes that it cannot compute from its own leaves, computes the shared inner
nodes once, and writes out each leaf's own proof from them.

Results: null values, null keys and a null group are values of their own (null first); rows that
repeat are leaves of their own; an empty table has no leaves and its root is null; texts of any
length are hashed whole; columns that are not named do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ranking import global_row_number
from threadmill.session import cut_lineage

ARITY = 8
# Consecutive leaves whose proofs are made together.
RANGE = ARITY**3
# The tree that joins the groups; the groups' own trees are numbered from 1.
TOP = 0


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and itself; null as a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: carried columns, ``tree, position, size, leaf``; ``nodes``: all nodes above them."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of nodes (tree, level, position, size, digest) above the leaves, one written table each."""
    longest = leaves.agg(F.max("size")).first()[0] or 0
    level, levels = leaves, []
    while longest > 1:
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        parents = (
            level.where("size > 1")
            .groupBy("tree", F.floor(F.col("position") / ARITY).alias("position"), F.ceil(F.col("size") / ARITY).alias("size"))
            .agg(F.sha2(F.array_join(children["digest"], "").cast("binary"), 256).alias("digest"))
        )
        level = cut_lineage(parents.withColumn("level", F.lit(len(levels) + 1)), "nodes")
        levels.append(level)
        longest = -(-longest // ARITY)
    return levels


def build(docs: DataFrame, columns: Sequence[str], group: str, key: str, carry: Sequence[str | Column] = ()) -> Manifest:
    """The manifest over ``columns`` of all rows.  ``carry`` columns stay beside the leaves."""
    hashed = docs.select(F.col(group).alias("_group"), F.col(key).alias("_key"), leaf_digest([F.col(c) for c in columns]).alias("leaf"), *carry)
    carried = hashed.columns[3:]
    placed = global_row_number(cut_lineage(hashed, "leaves"), ["_group", "_key", "leaf"], "_place")
    placed = cut_lineage(placed, "placed")
    groups = placed.groupBy("_group").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("size"))
    groups = cut_lineage(global_row_number(groups, ["_group"], "tree").withColumnRenamed("_group", "_tree_group"), "groups")
    leaves = placed.join(groups, F.col("_group").eqNullSafe(F.col("_tree_group"))).select(
        *carried, "tree", (F.col("_place") - F.col("_first")).alias("position"), "size", "leaf"
    )
    leaves = cut_lineage(leaves, "leaves")
    level = leaves.select("tree", F.lit(0).alias("level"), "position", "size", F.col("leaf").alias("digest"))
    nodes = level
    for more in _levels(level):
        nodes = nodes.unionByName(more)
    trees = groups.count()
    subroots = cut_lineage(nodes.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("position"),
        F.lit(trees).cast("long").alias("size"), "digest",
    ), "subroots")
    top = subroots
    for more in _levels(subroots):
        top = top.unionByName(more)
    root = top.where("size = 1").first()
    return Manifest(leaves, nodes.unionByName(top), trees, root["digest"] if root else None)


def _path(tree: int, size: int, trees: int) -> Iterator[tuple[int, int, int]]:
    """The levels (tree, level, size) from a tree's leaves up to the root, without those of one node."""
    for t, n in ((tree, size), (TOP, trees)):
        level = 0
        while n > 1:
            yield t, level, n
            level, n = level + 1, -(-n // ARITY)


def _above(tree: int, next_tree: int, at: int) -> int:
    """The place, on the next level of the path, of the node above the one at ``at``."""
    return at // ARITY if tree == next_tree else tree - 1


def missing_nodes(tree: int, size: int, trees: int, positions: set[int]) -> Iterator[tuple[int, int, int]]:
    """The fewest nodes (tree, level, position) that prove the leaves at ``positions`` together."""
    own = positions
    for t, level, n in _path(tree, size, trees):
        if level == 0 and t != tree:
            own = {tree - 1}
        elif level:
            own = {p // ARITY for p in own}
        for parent in {p // ARITY for p in own}:
            yield from ((t, level, p) for p in range(parent * ARITY, min(n, (parent + 1) * ARITY)) if p not in own)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _prove_range(tree: int, size: int, trees: int, leaves: dict[int, str], given: dict[tuple[int, int, int], str]):
    """Per leaf position: siblings (left, right) on every level, in shared lists from the root down."""
    levels, nodes = [], dict(leaves)
    subroot = next(iter(leaves.values())) if size == 1 else None
    for t, level, n in _path(tree, size, trees):
        if level == 0 and t != tree:
            subroot = next(iter(nodes.values()))
            nodes = {tree - 1: subroot}
        beside, above = {}, {}
        for parent in {p // ARITY for p in nodes}:
            first = parent * ARITY
            row = [nodes[p] if p in nodes else given[t, level, p] for p in range(first, min(n, first + ARITY))]
            above[parent] = _digest("".join(row))
            for k in range(len(row)):
                if first + k in nodes:
                    beside[first + k] = "".join(row[:k]), "".join(row[k + 1 :])
        levels.append((t, beside))
        nodes = above
    root = next(iter(nodes.values()))
    return levels, subroot or root, root


def prove(manifest: Manifest, leaves: DataFrame, claimed: str = "leaf") -> DataFrame:
    """Prove ``leaves`` (all or some rows of the manifest's), and check a claimed digest of each.

    Adds ``subroot``, ``proof_sha256`` (the digest of the leaf's siblings from its own level up, left
    to right), ``folded_root`` (the root that the claimed digest and the proof give) and
    ``verified`` (whether that is the manifest's root).
    """
    trees, published = manifest.trees, manifest.root
    ranged = leaves.withColumn("_range", F.floor(F.col("position") / RANGE))

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        tree, part = key[0].as_py(), key[1].as_py()
        size = rows.column("size")[0].as_py()
        wanted = list(missing_nodes(tree, size, trees, set(rows.column("position").to_pylist())))
        names = ["tree", "level", "position"]
        columns = {name: pa.array([w[i] for w in wanted], pa.int64()) for i, name in enumerate(names)}
        return pa.table(columns | {f"_{n}": pa.array([v] * len(wanted), pa.int64()) for n, v in (("for", tree), ("range", part))})

    asked = ranged.select("tree", "_range", "position", "size").groupBy("tree", "_range").applyInArrow(
        ask, "tree long, level long, position long, _for long, _range long"
    )
    given = asked.join(manifest.nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields)
    added = ["subroot", "proof_sha256", "folded_root", "verified"]

    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({n: [] for n in [*leaves_names, *added]})
        tree, size = rows.column("tree")[0].as_py(), rows.column("size")[0].as_py()
        places, own = rows.column("position").to_pylist(), rows.column("leaf").to_pylist()
        at = zip(*(fetched.column(n).to_pylist() for n in ("tree", "level", "position")))
        nodes = dict(zip(at, fetched.column("digest").to_pylist()))
        levels, subroot, root = _prove_range(tree, size, trees, dict(zip(places, own)), nodes)
        shared: dict[tuple[int, int], str] = {}

        def siblings(k: int, p: int) -> str:
            if k == len(levels):
                return ""
            if (k, p) not in shared:
                t, beside = levels[k]
                up = _above(t, levels[k + 1][0], p) if k + 1 < len(levels) else 0
                shared[k, p] = "".join(beside[p]) + siblings(k + 1, up)
            return shared[k, p]

        def fold(p: int, digest: str) -> str:
            for k, (t, beside) in enumerate(levels):
                left, right = beside[p]
                digest = _digest(left + digest + right)
                p = _above(t, levels[k + 1][0], p) if k + 1 < len(levels) else 0
            return digest

        def first(p: int) -> int:
            # A group of one document has no level of its own.
            return tree - 1 if size == 1 else p

        proofs = [_digest(siblings(0, first(p))) for p in places]
        folded = [root if c == o else fold(first(p), c) for p, o, c in zip(places, own, rows.column(claimed).to_pylist())]
        out = {n: rows.column(n) for n in leaves_names}
        made = [[subroot] * len(places), proofs, folded, [f == published for f in folded]]
        return pa.table(out | dict(zip(added, made)))

    leaves_names = leaves.columns
    return (
        ranged.groupBy("tree", "_range")
        .cogroup(given.groupBy("_for", "_range"))
        .applyInArrow(expand, f"{schema}, subroot string, proof_sha256 string, folded_root string, verified boolean")
    )
