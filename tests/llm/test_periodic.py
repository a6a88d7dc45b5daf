"""Periodic runs against a search that tries every stretch, on made-up word sequences."""

import random

import numpy as np
from pyspark.sql import functions as F

from threadmill.llm import periodic


def all_runs(words):
    """Every run, by trying each period and following it as far as it goes."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sequences():
    r = random.Random(3)
    for _ in range(150):
        words = []
        while len(words) < r.randint(0, 90):
            passage = [r.choice("abcAB") for _ in range(r.randint(1, 6))]
            words += passage * r.choice([1, 1, 2, 4, 5, 9]) + passage[: r.randint(0, len(passage))]
        yield words
    yield ["ha"] * 5
    yield ["ha"] * 30_000
    yield ["x", *["ha", "ho", "hi"] * 7_000, "ha", "y"]


def test_runs_match_a_search_of_all_stretches(spark):
    texts = [" \t".join(w) + r for w, r in zip(sequences(), ["", "\n", " "] * 60)]
    rows = [(i, t, "kept") for i, t in enumerate([*texts, None, "", " \n "])]
    rows += rows[:3]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("words", F.lit(1))
    got = periodic.find_runs(df.repartition(3)).orderBy("doc_id").collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").split()
        small = words if len(words) < 1000 else words[:1] + words[-1:]
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words) and row.words == 1
        assert row.collapsed == collapse(words, runs)
        if small is words:
            assert runs == all_runs(words), words
    long = {len((r.text or "").split()): [tuple(x) for x in r.runs] for r in got}
    assert long[30_000] == [(0, 30_000, 1)] and long[21_003] == [(1, 21_001, 3)]
    assert periodic.find_runs(df.where("false")).count() == 0


def test_grammar_extends_equal_stretches_exactly():
    r = np.random.default_rng(1)
    values = np.concatenate([[90], np.tile(r.integers(0, 2, 50), 8), r.integers(0, 2, 300), [5] * 40, [91]])
    i, j = np.sort(r.integers(1, len(values) - 1, (2, 3000)), axis=0)
    i, j = i[i < j], j[i < j]
    grammar = periodic.Grammar(values)

    def ahead(a, b, step):
        n = 0
        while values[a] == values[b]:
            a, b, n = a + step, b + step, n + 1
        return n

    assert grammar.equal_length(i, j).tolist() == [ahead(a, b, 1) for a, b in zip(i, j)]
    assert grammar.equal_length(i, j, back=True).tolist() == [ahead(a - 1, b - 1, -1) for a, b in zip(i, j)]
