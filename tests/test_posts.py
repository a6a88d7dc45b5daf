"""Listings and scans against brute-force results computed in pandas."""

from pyspark.sql import functions as F

from tests import oracle
from threadmill.operators import posts
from threadmill.sources.landed import ForumTables


def test_hot_listing_by_another_ranking_column(spark):
    t = ForumTables(spark, oracle.data_root("odd"))
    latest = posts.latest_posts(t.posts, ["community_id", "num_comments"])
    got = {
        (r["community_id"], r["rank"]): r["post_id"]
        for r in posts.listing_hot(latest, t.communities, 3, rank_by="num_comments").collect()
    }
    frame = latest.toPandas()
    known = set(r[0] for r in t.communities.select("community_id").collect())
    expected = {}
    for cid, group in frame[frame["community_id"].isin(known)].groupby("community_id"):
        ranked = group.sort_values(["num_comments", "post_id"], ascending=[False, True]).head(3)
        for rank, pid in enumerate(ranked["post_id"], 1):
            expected[(cid, rank)] = pid
    assert got == expected


def test_scan_by_list_or_names_table(spark):
    t = ForumTables(spark, oracle.data_root("odd"))
    names = [r[0] for r in t.communities.where(F.col("lang") == "fr").select("name").collect()]
    by_list = posts.scan_posts(t.posts, t.communities, names)
    by_table = posts.scan_posts(t.posts, t.communities, t.communities.where(F.col("lang") == "fr").select("name"))
    assert oracle.normalized(by_list.collect()) == oracle.normalized(by_table.collect())
    assert by_list.count() > 0
