"""Records delivered again in later micro-batches, and polls and posts that land out of step."""

import random

import pytest
from threadmill.operators import layers
from threadmill.streaming import ledger


PUBLISHED = "poll_id long, listing string, rank int, post_id long, batch_id long"


@pytest.mark.parametrize("bits", [2, 20])
def test_ranges_hold_exactly_the_stored_offsets(spark, monkeypatch, bits):
    monkeypatch.setattr(ledger, "BLOCK_BITS", bits)
    r, stored = random.Random(bits), set()
    before = spark.createDataFrame([], ledger.RANGES)
    for _ in range(3):
        batch = [("t", r.randint(0, 2), r.choice([0, 5_000_000]) + r.randint(0, 60)) for _ in range(80)]
        records = spark.createDataFrame(batch, "topic string, partition int, offset long")
        new = ledger.outside_ranges(records, before)
        assert sorted(map(tuple, new.collect())) == sorted(b for b in batch if b not in stored)
        stored |= set(batch)
        rows = ledger.merge_ranges(ledger.offset_ranges(records).unionByName(before)).collect()
        assert {(t, p, o) for t, p, a, b in rows for o in range(a, b + 1)} == stored
        assert sum(("t", p, b + 1) in stored for _, p, _, b in rows) == 0
        before = spark.createDataFrame(rows, ledger.RANGES)
