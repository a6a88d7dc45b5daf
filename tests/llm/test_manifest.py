"""The Merkle manifest against trees folded one document at a time, on made-up documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from threadmill.llm import manifest

COLUMNS = ["doc_id", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(nodes):
    """The last node above ``nodes``, and the siblings of each of them on the way."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for d, p in enumerate(at):
            proofs[d] += "".join(runs[p // 8][: p % 8] + runs[p // 8][p % 8 + 1 :])
            at[d] = p // 8
        nodes = [digest(*r) for r in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for g, d, t in rows:
        groups.setdefault(g, []).append((d is not None, d or 0, leaf(d, t)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [fold([x[2] for x in sorted(groups[g])]) for g in names]
    root, top = fold([t[0] for t in trees])
    return root, sorted(
        (x[2], trees[i][0], digest(p, top[i])) for i, g in enumerate(names) for x, p in zip(sorted(groups[g]), trees[i][1])
    )


@pytest.mark.parametrize("sizes", [{"en": 1300, "é": 9, None: 1, "de": 64, **{f"x{i}": 1 + i for i in range(9)}}, {"en": 1}, {None: 8}, {"a": 600}])
def test_roots_and_proofs_match_whole_trees(spark, sizes):
    rows = [(g, None if i == 5 else 7 * i % 1009, None if i == 3 else f"Té{i % 50}") for g, n in sizes.items() for i in range(n)]
    rows += rows[:1]
    df = spark.createDataFrame(rows, "lang string, doc_id long, text string").repartition(5)
    altered = F.when(F.col("text").endswith("7"), F.lower("text")).otherwise(F.col("text"))
    claimed = manifest.leaf_digest([F.col("doc_id"), altered]).alias("claimed")
    built = manifest.build(df, COLUMNS, "lang", "doc_id", carry=["text", claimed])
    root, leaves = expected(rows)
    assert built.root == root
    proved = manifest.prove(built, built.leaves, "claimed").collect()
    assert sorted((r.leaf, r.subroot, r.proof_sha256) for r in proved) == leaves
    for r in proved:
        assert r.verified == (r.folded_root == root) == (not (r.text or "").endswith("7"))
    some = built.leaves.where("position % 37 = 5 or size = 1")
    again = manifest.prove(built, some).collect()
    assert len(again) == some.count() and all(r.verified for r in again)
    assert {(r.leaf, r.proof_sha256) for r in again} <= {x[::2] for x in leaves}


def test_fewest_nodes_are_asked_for():
    assert list(manifest.missing_nodes(1, 8, 1, set(range(8)))) == []
    assert sorted(manifest.missing_nodes(1, 17, 1, {16})) == [(1, 1, 0), (1, 1, 1)]
    assert sorted(manifest.missing_nodes(2, 1, 3, {0})) == [(0, 0, 0), (0, 0, 2)]


def test_empty_table_has_no_root(spark):
    df = spark.createDataFrame([], "lang string, doc_id long, text string")
    built = manifest.build(df, COLUMNS, "lang", "doc_id")
    assert built.root is None and manifest.prove(built, built.leaves).count() == 0
