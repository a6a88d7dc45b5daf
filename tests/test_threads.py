"""Comment trees against a brute-force walk, on small threads built here (odd rows included)."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from threadmill.operators import ranking, threads
from threadmill.schemas import POST_COMMENTS


def comment(cid, post, parent, pos, author="ann", body="hi", score=1, created=1.0, stub=False):
    return (cid, f"t1_{cid}", post, parent, pos, author, body, score, created, stub, None)


def brute_force(rows):
    """Breadth-first walk per post over landed, non-stub, same-post parents."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], r)
    nodes = {cid: r for cid, r in by_id.items() if not r[9]}
    out = {}
    for cid, r in nodes.items():
        path, cur, seen = [], r, set()
        while True:
            if cur[0] in seen:
                path = None
                break
            seen.add(cur[0])
            path.insert(0, cur[4])
            parent = cur[3]
            if parent is None:
                break
            p = nodes.get(parent)
            if p is None or p[2] != cur[2]:
                path = None
                break
            cur = p
        if path is not None:
            out[cid] = (r[2], len(path), path)
    order = defaultdict(list)
    for cid, (post, depth, path) in out.items():
        order[post].append((depth, path, cid))
    result = {}
    for post, items in order.items():
        for i, (depth, path, cid) in enumerate(sorted(items), 1):
            result[cid] = (post, depth, path, i)
    return result


def odd_forest():
    rows = [
        comment(1, 10, None, 0),
        comment(2, 10, 1, 1),
        comment(3, 10, 1, 0),
        comment(4, 10, 3, 0, author=None),
        comment(5, 10, 99, 0),  # parent never landed
        comment(6, 10, 5, 0),  # below an orphan
        comment(7, 10, None, 1),
        comment(8, 10, 7, 0, author="RemindMeBot"),
        comment(9, 10, 8, 0, author="Annie"),  # reply to a bot survives the author filter
        comment(11, 20, 2, 0),  # parent lives in another post
        comment(12, 20, None, 0),
        comment(13, 20, 14, 0),  # a parent cycle
        comment(14, 20, 13, 0),
        comment(15, 20, 12, 0, stub=True),
        comment(16, 20, 15, 0),  # below a placeholder
        comment(2, 10, 1, 1),  # exact repeat
    ]
    chain = [comment(100 + d, 30, (100 + d - 1) if d else None, d % 2) for d in range(40)]
    return rows + chain


def random_forest(seed=7, n=400, first_id=1000):
    rnd = random.Random(seed)
    rows = []
    for cid in range(first_id, first_id + n):
        post = rnd.choice([1, 2, 3])
        parent = None if rnd.random() < 0.2 else rnd.randint(first_id, first_id + n + 20)
        rows.append(comment(cid, post, parent, rnd.randint(0, 3), stub=rnd.random() < 0.05))
    return rows


def check(spark, rows, window_group_limit=ranking.WINDOW_GROUP_LIMIT):
    df = spark.createDataFrame(rows, POST_COMMENTS)
    got = {
        r["comment_id"]: (r["post_id"], r["depth"], list(r["path"]), r["bfs_order"])
        for r in threads.flatten_comment_tree(df, window_group_limit).collect()
    }
    assert got == brute_force(rows)


def test_flatten_odd_forest(spark):
    check(spark, odd_forest())


def test_flatten_random_forest(spark):
    check(spark, random_forest())


def test_flatten_numbers_large_threads_across_tasks(spark):
    # a bound of 10 comments per thread forces the range-partitioned numbering
    check(spark, odd_forest() + random_forest(seed=3, n=300), window_group_limit=10)


def test_thread_stats(spark):
    rows = odd_forest()
    df = spark.createDataFrame(rows, POST_COMMENTS)
    stats = {r["post_id"]: r.asDict() for r in threads.thread_stats_per_post(df).collect()}
    assert stats[10]["n_comments"] == 9 and stats[10]["n_unreachable"] == 2 and stats[10]["max_depth"] == 3
    assert stats[20]["n_stubs"] == 1 and stats[20]["n_comments"] == 5 and stats[20]["n_unreachable"] == 4
    assert stats[20]["max_depth"] == 1
    assert stats[30]["max_depth"] == 40 and stats[30]["n_top_level"] == 1


def test_kept_comments_keep_replies_to_bots(spark):
    df = spark.createDataFrame(odd_forest(), POST_COMMENTS)
    kept = threads.kept_thread_comments(df)
    ids = {r["comment_id"] for r in kept.where(F.col("post_id") == 10).collect()}
    assert ids == {1, 2, 3, 7, 9}


def test_nest_comments_gives_empty_list_not_null(spark):
    df = spark.createDataFrame(odd_forest(), POST_COMMENTS)
    posts = spark.createDataFrame([(10,), (20,), (40,)], "post_id long")
    nested = {r["post_id"]: r["comments"] for r in threads.nest_comments(posts, threads.kept_thread_comments(df)).collect()}
    assert nested[40] == [] and nested[20] == [c for c in nested[20]]
    assert [c["body"] for c in nested[10]] == ["hi"] * 5


def test_bot_and_author_filters(spark):
    rows = [comment(i, 1, None, i, author=a) for i, a in enumerate([None, "RemindMeBot", "Abbott", "AutoModerator", "", "TallyBOT"])]
    df = spark.createDataFrame(rows, POST_COMMENTS)
    kept = threads.drop_bot_comments(threads.drop_authorless_comments(df))
    assert sorted(r["author"] for r in kept.collect()) == ["", "AutoModerator"]
    assert threads.drop_bot_comments(df).where(F.col("author").isNull()).count() == 1


def test_orphans(spark):
    df = spark.createDataFrame(odd_forest(), POST_COMMENTS)
    posts = spark.createDataFrame([(10, 1)], "post_id long, x int")
    got = {(r["comment_id"], r["post_landed"]) for r in threads.orphan_comments(df, posts).collect()}
    assert got == {(5, True)}


def test_row_number_within_matches_a_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    got = {r["k"]: r["rn"] for r in ranking.row_number_within(df, ["g"], [F.desc("v"), "k"], "rn", 50).collect()}
    windowed = {r["k"]: r["rn"] for r in ranking.row_number_within(df, ["g"], [F.desc("v"), "k"], "rn").collect()}
    assert windowed == got
    expected = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2])), 1):
            expected[r[2]] = i
    assert got == expected
    total = {r["k"]: r["n"] for r in ranking.global_row_number(df, ["v", "k"], "n").collect()}
    assert sorted(total.values()) == list(range(1, 501))
