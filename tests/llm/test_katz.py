"""The back-off model against one that holds all counts in memory, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadmill.llm import katz, packed


class Whole:
    """The same model with every count in one place and probabilities by recursion."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order)]
        for ws in texts:
            ws = ["<s>", *ws]
            for i in range(1, len(ws)):
                for n in range(1, min(order, i + 1) + 1):
                    if n == 1 or i - n + 1 >= 0:
                        self.counts[n - 1][tuple(ws[i - n + 1 : i + 1])] += 1
        self.texts = len(texts)
        self.n, self.v = sum(self.counts[0].values()), len(self.counts[0])
        self.discount = [None] + [
            katz.discounts(np.array([0] + [sum(c == r for c in cs.values()) for r in range(1, 8)])) for cs in self.counts[1:]
        ]
        self.after = {}
        for cs in self.counts[1:]:
            for g, c in cs.items():
                self.after.setdefault(g[:-1], {})[g[-1]] = c

    def p(self, word, history):
        if not history:
            return (self.counts[0][word,] + 1) / (self.n + self.v + 1)
        after = self.after.get(history)
        if not after:
            return self.p(word, history[1:])
        d = self.discount[len(history)]
        total = sum(after.values()) + all(c > 5 for c in after.values())
        seen = lambda c: (d[c] if c <= 5 else 1) * c / total
        if word in after:
            return seen(after[word])
        left = 1 - sum(map(seen, after.values()))
        return left / (1 - sum(self.p(w, history[1:]) for w in after)) * self.p(word, history[1:])

    def score(self, ws, order):
        ws = ["<s>", *ws]
        return sum(math.log10(self.p(ws[i], tuple(ws[max(0, i - order + 1) : i]))) for i in range(1, len(ws)))


def words(text):
    return [*(text or "").lower().split(), "</s>"]


@pytest.mark.parametrize("order,spread", [(2, 10**5), (2, 20), (3, 10**5), (3, 30)])
def test_scores_match_counts_held_in_one_place(spark, monkeypatch, order, spread):
    monkeypatch.setattr(katz, "SPREAD_TOKENS", spread)
    monkeypatch.setattr(katz, "PARTITION_GRAMS", 60)
    r = random.Random(order)
    stock = ["new york", *[f"W{min(r.randint(1, 60), r.randint(1, 60))}" for _ in range(50)]]
    texts = [" ".join(r.choice(stock) for _ in range(r.randint(0, 40))) for _ in range(90)] + [None, "", "unknown words W1"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(4)
    got = katz.score(df, "doc_id", "text", F.col("doc_id") % 7 != 2, order).orderBy("key").collect()
    model = Whole([words(t) for i, t, _ in rows if i % 7 != 2], order)
    assert len(got) == len(rows)
    for g in got:
        ws = words(texts[g.key])
        assert (g.n_tokens, g.train_tokens, g.train) == (len(ws), model.n, g.key % 7 != 2)
        assert g.n_known == sum(model.counts[0][w,] > 0 for w in ws)
        assert g.base_score == pytest.approx(sum(math.log10(model.p(w, ())) for w in ws))
        assert g.score == pytest.approx(model.score(ws, order)), ws
    vocabulary = [w for w, in model.counts[0]]
    for history in [h for h in model.after if len(h) == order - 1][:20]:
        unknown = model.p("never seen", history)
        assert sum(model.p(w, history) for w in vocabulary) + unknown == pytest.approx(1)


def test_tables_without_rows_or_without_training(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert katz.score(df.where("false"), "doc_id", "text", F.lit(True)).count() == 0
    rows = katz.score(df, "doc_id", "text", F.lit(False)).orderBy("key").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows] == [(3, 0, 0, 0), (1, 0, 0, 0)]


def test_packed_numbers_come_back():
    for values in ([], [0], [2**63 + 5, 1, 0], list(range(300))):
        values = np.array(values, np.uint64)
        assert (packed.unpack(packed.pack(values)) == values).all()
        assert (packed.unpack(packed.pack(np.sort(values), True), True) == np.sort(values)).all()
