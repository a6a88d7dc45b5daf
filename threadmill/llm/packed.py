"""Packed integers, and tables written under settings of their own."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Shuffle files are deleted as soon as the table that needed them is written.
DELETE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run jobs under other settings of the session, which come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Integers as few bytes: the narrowest type, its bytes placed by significance, compressed."""
    values = np.asarray(values)
    if rising:
        values = np.diff(values, prepend=values[:1] * 0)
    values = values.astype(np.uint64)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(values) or int(values.max()) < 1 << 8 * w)
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, rising: bool = False) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], width * n, "zstd"), np.uint8).reshape(width, n)
    values = np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(n).astype(np.uint64)
    return np.cumsum(values, dtype=np.uint64) if rising else values


def signed(data: bytes, rising: bool = False) -> np.ndarray:
    return unpack(data, rising).view(np.int64)
