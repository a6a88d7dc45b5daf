"""Approximate reports within their error bounds, and extraction end to end."""

import json

import duckdb
from pyspark.sql import functions as F

from tests import oracle
from threadmill.operators import community_sql, tokens_sql
from threadmill.plans import jobs


def test_approx_distinct_authors_within_five_percent(spark):
    root = oracle.data_root("sf0.01")
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_authors(spark, root).collect()}
    _, exact = oracle.duckdb_rows(root, community_sql.APPROX_DISTINCT_AUTHORS_SQL)
    assert len(got) == len(exact)
    for cid, month, n, authors in exact:
        est_n, est = got[(cid, month)]
        assert est_n == n
        assert abs(est - authors) <= max(1, 0.05 * authors)


def test_reply_latency_quantiles_within_rank_error(spark):
    root = oracle.data_root("sf0.01")
    got = {r["community_id"]: r for r in jobs.reply_latency_quantiles(spark, root).collect()}
    con = duckdb.connect()
    for name in oracle.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    lat = con.sql(
        community_sql.REPLY_LATENCY_QUANTILES_SQL.split("SELECT community_id, count(*)")[0]
        + "SELECT community_id, list(lat ORDER BY lat) FROM lat GROUP BY community_id"
    ).fetchall()
    for cid, values in lat:
        row = got[cid]
        n = len(values)
        assert row["n_posts"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= row[name] <= hi


def test_approx_top_tokens_bounds(spark):
    root = oracle.data_root("sf0.01")
    got = {r["token"]: r["est_count"] for r in jobs.approx_top_tokens(spark, root).collect()}
    _, exact = oracle.duckdb_rows(root, tokens_sql.COMMENT_TOKEN_FREQUENCIES_SQL)
    counts = sorted((n for _, n, _, _ in exact), reverse=True)
    total = sum(counts)
    kth = counts[99] if len(counts) >= 100 else 0
    exact_by = {t: n for t, n, _, _ in exact}
    assert len(got) == min(100, len(counts))
    for token, est in got.items():
        assert abs(est - exact_by[token]) <= 0.001 * total
        assert exact_by[token] >= kth - 0.002 * total
    for token, n in exact_by.items():
        if n > kth + 0.002 * total:
            assert token in got


def test_publish_reads_back_one_record_per_message(spark):
    root = oracle.data_root("sf0.001")
    published = jobs.publish_messages(spark, root)
    n = jobs.extract_listing_messages(spark, root).count()
    assert published.count() == n
    assert published.select("partition", "offset").distinct().count() == n
    assert published.where(F.col("key").isNotNull()).count() == 0
