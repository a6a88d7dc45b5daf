"""Author influence against a dense solution of its equations."""

import numpy as np
import pytest

from tests import oracle
from threadmill.operators import influence
from threadmill.sources.landed import ForumTables


def dense(authors, replies):
    place = {a: i for i, a in enumerate(authors)}
    n, m = len(authors), np.zeros((len(authors),) * 2)
    for source, target, count in replies:
        m[place[target], place[source]] = count
    given = m.sum(axis=0)
    m = np.where(given > 0, m / np.maximum(given, 1), 1 / n)
    return dict(zip(authors, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n)).tolist()))


def check(authors, replies):
    names, pairs = [r.author for r in authors.collect()], [tuple(r) for r in replies.collect()]
    want, got = dense(names, pairs), influence.author_influence(authors, replies).collect()
    assert len(got) == len(names) and sum(r.influence for r in got) == pytest.approx(1, abs=1e-3)
    for r in got:
        assert r.influence == pytest.approx(want[r.author], rel=0.01)
        assert r.n_replies == sum(n for _, target, n in pairs if target == r.author)


def test_values_solve_the_equations(spark):
    t = ForumTables(spark, oracle.data_root("sf0.001"))
    check(*influence.author_replies(t.posts, t.post_comments))


def test_chains_and_rings_converge(spark):
    # Slowest when influence runs around a ring that few others answer.
    names = [f"a{i}" for i in range(40)]
    ring = [(names[i], names[(i + 1) % 20], 3) for i in range(20)] + [(names[i], names[i - 1], 1) for i in range(21, 40)]
    check(spark.createDataFrame([(a,) for a in names], "author string"), spark.createDataFrame(ring, "source string, target string, n long"))


def test_replies_to_oneself_bots_and_missing_authors_do_not_count(spark):
    posts = spark.sql("select 1L post_id, 'ann' author, timestamp'2026-01-01' retrieved_at")
    rows = [(1, None, "bob"), (2, 1, "ann"), (3, 2, "ann"), (4, 3, "aBot"), (5, 4, "cid"), (6, 5, None), (7, 6, "bob"), (8, 99, "dee")]
    comments = spark.createDataFrame([(c, 1, p, a, False) for c, p, a in rows] * 2, "comment_id long, post_id long, parent_id long, author string, is_stub boolean")
    authors, replies = influence.author_replies(posts, comments)
    assert {r.author for r in authors.collect()} == {"ann", "bob", "cid", "dee"}
    assert {tuple(r) for r in replies.collect()} == {("bob", "ann", 1), ("ann", "bob", 1)}
