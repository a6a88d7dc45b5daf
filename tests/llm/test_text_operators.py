"""Operators on whole texts against brute-force versions over small made-up tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from threadmill.llm import lines, mixing, neighbours, personal_data, queries, search, similarity, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def without_repeats(texts, min_words):
    """Remove every run of lines that occurs before, trying all runs."""
    first, out = {}, []
    split = [t.split("\n") if t is not None else [] for t in texts]
    for d, ls in enumerate(split):
        for i in range(len(ls)):
            for j in range(i + 1, len(ls) + 1):
                first.setdefault(tuple(ls[i:j]), (d, i))
    for d, ls in enumerate(split):
        gone = set()
        for i in range(len(ls)):
            for j in range(i + 1, len(ls) + 1):
                if sum(x.count(" ") + 1 for x in ls[i:j]) >= min_words and first[tuple(ls[i:j])] != (d, i):
                    gone.update(range(i, j))
        out.append(None if texts[d] is None else "\n".join(x for i, x in enumerate(ls) if i not in gone))
    return out


def test_line_dedup_removes_all_later_runs_and_nothing_else(spark):
    r = random.Random(5)
    stock = ["a b c", "d", "e f", "", "g h i j k l", "m n"]
    texts = ["\n".join(r.choice(stock) for _ in range(r.randint(1, 9))) for _ in range(25)] + [None, ""]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    rows = sorted(lines.remove_repeated_lines(df, min_words=7).collect())
    assert [x.text for x in rows] == without_repeats(texts, 7)
    assert {x.line for x in rows} == {"kept"}
    again = sorted(lines.remove_repeated_lines(df.union(df.where("doc_id % 3 > 0 and text <> ''")), min_words=7).collect())
    assert sorted(set(again)) == rows and len(again) > len(rows)
    assert lines.remove_repeated_lines(df.where("false")).count() == 0


def classes(rows, n, percent):
    sets = [frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if (w := words(t)) else frozenset() for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (d, _), x in zip(rows, label, strict=True):
        if d is not None:
            least[x] = min(d, least.get(x, d))
    return sorted(((d, len(s), least.get(x)) for (d, _), s, x in zip(rows, sets, label, strict=True)), key=str)


@pytest.mark.parametrize("n, percent", [(5, 80), (2, 60)])
def test_similarity_join_loses_no_link(spark, n, percent):
    r = random.Random(3)
    stock, rows = [f"w{i}" for i in range(300)], []
    for group in range(12):
        base = [r.choice(stock) for _ in range(r.choice([3, 20, 60, 90]))]
        for _ in range(r.choice([1, 2, 9, 30])):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(stock)
            rows.append((len(rows), "One header for many texts " * (group % 3) + " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "a b"), (903, "A  b\n"), (None, rows[5][1]), rows[0]]
    found = similarity.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    assert sorted((tuple(x) for x in found), key=str) == classes(rows, n, percent)


def test_a_node_joins_a_region_once_however_its_copies_lie(spark):
    df = spark.createDataFrame([("a b c d e f g h",)] * 40, "text string").repartition(8)
    members = similarity.region_members(df, "text", 2, 80).collect()
    assert len(members) == len(set(members)) == 2


def test_one_row_of_near_copies_stays_whatever_their_ids(spark):
    rows = [(2, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")]
    rows += [(None, "g h i j k l"), (None, "g h i j k l"), (3, ""), (3, ""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, df, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[4], *rows[6:]], key=str)


def test_search_equals_scoring_every_document(spark):
    r = random.Random(2)
    docs = [(i, " ".join(r.choice("abcdefghij") * r.randint(1, 2) for _ in range(r.randint(1, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), docs[7], (None, docs[8][1])]
    asked = [(1, "aa b C"), (2, "jj jj zz"), (3, None), (4, "nothing")]
    counts = [(d, Counter(words(t))) for d, t in docs]
    mean, held = sum(sum(c.values()) for _, c in counts) / len(docs), Counter(w for _, c in counts for w in c)
    expected = []
    for key, text in asked:
        scored = []
        for d, c in counts:
            norm = search.K1 * (1 - search.B + search.B * sum(c.values()) / mean)
            idf = lambda w: math.log1p((len(docs) - held[w] + 0.5) / (held[w] + 0.5))
            s = sum(n * idf(w) * c[w] * (search.K1 + 1) / (c[w] + norm) for w, n in Counter(words(text)).items() if c[w])
            if s:
                scored.append((-round(s, 9), d is None, d or 0))
        expected += [(key, i + 1, -s) for i, (s, _, _) in enumerate(sorted(scored)[:5])]
    frames = [spark.createDataFrame(x, f"{k} long, text string") for x, k in ((docs, "doc_id"), (asked, "query_id"))]
    found = search.search(*frames, 5, "query_id").collect()
    assert sorted((x.query_id, x.rank, round(x.score, 9)) for x in found) == expected
    assert search.search(frames[0].where("false"), frames[1], 5, "query_id").count() == 0


def test_every_twentieth_document_is_searched_for(spark, scratch):
    rows = [(i, None if i == 40 else f"word{i} pair{i // 2} common") for i in range(101)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.search_documents(spark, scratch).where("rank <= 2").collect()
    assert sorted((x.query_id, x.rank, x.doc_id) for x in found if x.rank == 1) == [(i, 1, i) for i in (0, 20, 60, 80, 100)]
    assert {x.doc_id for x in found if x.query_id == 60 and x.rank == 2} == {61}


def test_neighbour_search_finds_nine_in_ten(spark):
    g = np.random.default_rng(1)
    vectors = g.normal(size=(9000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (None, [1.0] * 16), rows[0]]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = neighbours.search(usable, neighbours.neighbour_graph(usable), usable.where("node % 100 = 0"), 10).collect()
    lists = {}
    for x in found:
        lists.setdefault(x.node, set()).add(x.near)
    hits = 0
    for q, near in lists.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:10].tolist()))
    assert len(lists) == 90 and hits / 900 >= 0.9


def test_neighbour_search_among_long_vectors_and_copies(spark):
    g = np.random.default_rng(7)
    centres = g.normal(size=(12, 64)) / 8
    vectors = (centres[g.integers(0, 12, 2400)] + g.normal(size=(2400, 64)) * 0.05) * g.lognormal(0, 0.5, size=(2400, 1))
    vectors[g.permutation(2400)[:100]] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    found = neighbours.search(df, neighbours.neighbour_graph(df), df.where("node % 20 = 0"), 20).collect()
    lists = {}
    for x in found:
        lists.setdefault(x.node, set()).add(x.near)
    hits = []
    for q, near in lists.items():
        scores = np.round(vectors @ vectors[q], 9)
        scores[q] = -np.inf
        hits.append(len(near & set(np.argsort(-scores, kind="stable")[:20].tolist())) / 20)
    # The lists of a small table are complete, so nothing may be missed.
    assert len(found) == 120 * 20 and min(hits) == 1


def test_a_task_compares_a_bounded_slice_of_vectors(spark, monkeypatch):
    compare = neighbours._compare

    def bounded(k):
        def run(asked, fetched):
            assert len(fetched) < 1000
            return compare(k)(asked, fetched)

        return run

    monkeypatch.setattr(neighbours, "_compare", bounded)
    monkeypatch.setattr(neighbours, "SLICE_VECTORS", 500, raising=False)
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    found = neighbours.search(df, neighbours.neighbour_graph(df), df.where("node % 20 = 0"), 5)
    assert found.count() == 150 * 5


def test_base_patterns_find_what_plain_expressions_find():
    r = random.Random(1)
    plain = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    valid = [
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)),
        lambda m: 9 <= len(digits(m)) <= 15,
    ]
    for _ in range(5000):
        text = "".join(r.choice("a1.@+- (9)2%") for _ in range(r.randint(1, 60)))
        found = [(k, *m.span()) for k in range(4) for m in re.finditer(plain[k], text) if valid[k](m)]
        assert personal_data.base_spans(text) == found


def test_numbers_of_thousands_of_digits_are_read():
    zeros = "0" * 5000
    assert personal_data.base_spans(f"{zeros}.1.1.1 and 1.{zeros}9.2.3") == [(0 + 1, 0, 5006), (1, 5011, 5018 + 5000)]
    assert not personal_data.base_spans("9" * 5000 + ".1.1.1")


def test_random_field_adds_other_ways_of_writing(spark):
    # Made-up numbers and addresses.
    rows = [(i, f"call +1 (555) 555-{i:04d} now or pay 4111111111111111, mail a{i}@b.example") for i in range(60)]
    rows += [(60, None), (61, ""), (62, "pay 4111.1111.1111.1111 today")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: x.personal_data for x in personal_data.find(df, personal_data.train(df)).collect()}
    assert found[60] == found[61] == []
    assert [(x.kind, x.base) for x in found[62]] == [("card", False)]
    assert [x.kind for x in found[3]] == ["email", "card", "phone"]


def test_toxicity_on_texts_not_trained_on(spark):
    r = random.Random(4)
    stock = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(1200):
        text = [r.choice(stock) for _ in range(40)]
        if i % 4 == 0:
            text[r.randrange(40)] = r.choice(["vile", "nasty"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (1200, None, None), (1201, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score(df, toxicity.train(df.where("doc_id < 800"), "text", "toxic")).where("doc_id >= 800").collect()
    right = [(x.score >= 0.7) == (x.toxic == 1) for x in scored if x.toxic is not None]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= x.score < 0.7 for x in scored if x.toxic is None)


def test_pipeline_mix_tells_rows_with_equal_or_missing_ids_apart(spark):
    rows = [(None if i % 2 else i % 30, "w " * (1 + i % 19), f"s{i % 3}", i) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long")
    mixed = corpus_pipeline.mix(spark, df, "")
    size = lambda d: d.agg({"n": "sum"}).first()[0]
    count = lambda d: d.selectExpr("size(split(trim(text), ' ')) n")
    assert mixed.columns == df.columns and abs(size(count(mixed)) - size(count(df))) <= 60
    assert max(r["count"] for r in mixed.groupBy("_row").count().collect()) <= 3


def test_mix_nears_its_targets(spark):
    r = random.Random(6)
    rows = [(i, "w " * r.randint(0, 30), r.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(3000, None, "a"), rows[1]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df).collect()
    assert len(mixed) == len(rows)
    assert all(x.taken <= 3 * x.size for x in mixed)
    targets = {x.source: x.target for x in mixed}
    assert math.isclose(sum(targets.values()), sum(x.size for x in mixed))
    for source, target in targets.items():
        assert abs(sum(x.taken for x in mixed if x.source == source) - target) < 100
    assert sorted(mixing.mix_sources(df).collect(), key=str) == sorted(mixed, key=str)
    assert mixing.mix_sources(df.where("false")).count() == 0


def test_pipeline_mix_takes_what_the_operator_takes_without_moving_texts(spark):
    words = lambda i: "w " * (i * 7919 % 90)
    rows = [(i, [None, "a", "b", "c"][i % 7 % 4], words(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    want = {r.doc_id: r.taken // r.size for r in mixing.mix_sources(df).where("size > 0").collect()}
    got = {r.doc_id: r.times for r in mixing.with_times_taken(df, "times").where("text <> ''").collect()}
    assert got == want and len(set(want.values())) > 1
    plan = corpus_pipeline.mix(spark, df, "")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
