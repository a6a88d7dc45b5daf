"""Stable record ids derived from a record's position on the topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_layout(hex32: Column) -> Column:
    """Lay 32 hexadecimal characters out as 8-4-4-4-12, joined by hyphens."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """UUID-shaped id: the MD5 of 'topic:partition:offset'.

    The same record gets the same id in every layer, replay and run, so layer tables can be
    upserted by id and joined with each other.
    """
    key = F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))
    return uuid_layout(F.md5(F.encode(key, "UTF-8")))
