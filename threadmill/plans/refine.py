"""Batch refinement: the whole topic, or a stored bronze table, into the layer tables.

``refine_topic`` reads the topic once, writes bronze, then derives silver from the written
bronze table and gold from the written silver table, so every layer is read back from
storage instead of being recomputed, and ids agree across layers.  Tables are overwritten,
so a rerun leaves the rows of one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.layers import bronze_layer, comments_from_json, comments_to_json, gold_layer, silver_layer, welcome_prefixes
from threadmill.operators.records import conform_layer, upsert_by_key
from threadmill.schemas import BRONZE_FLAT, LAYERS, flat
from threadmill.sources.keyed import declare_table
from threadmill.sources.versioned import VersionedTable
from threadmill.streaming.layers import LayerSink


def layer_path(out_dir: str, layer: str) -> str:
    """The folder of one layer table under a refinement output folder."""
    return f"{out_dir.rstrip('/')}/{layer}"


def refine_topic(
    spark: SparkSession, records: DataFrame, communities: DataFrame, out_dir: str, fmt: str = "parquet"
) -> dict[str, str]:
    """Write bronze, silver and gold tables for all topic records; returns their paths."""
    prefixes = welcome_prefixes(communities)
    paths = {layer: layer_path(out_dir, layer) for layer in ("bronze", "silver", "gold")}
    bronze_layer(records).write.format(fmt).mode("overwrite").save(paths["bronze"])
    bronze = spark.read.format(fmt).load(paths["bronze"])
    silver_layer(bronze, prefixes if prefixes is not None else communities).write.format(fmt).mode(
        "overwrite"
    ).save(paths["silver"])
    silver = spark.read.format(fmt).load(paths["silver"])
    gold_layer(silver).write.format(fmt).mode("overwrite").save(paths["gold"])
    return paths


def layer_presence(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per id in any layer table: where it is, and its comment counts."""
    bronze = spark.read.format(fmt).load(paths["bronze"]).select(
        "id", F.lit(True).alias("in_bronze"), F.size("comments").alias("n_comments_bronze")
    )
    silver = spark.read.format(fmt).load(paths["silver"]).select(
        "id", F.lit(True).alias("in_silver"), F.size("comments").alias("n_comments_silver")
    )
    gold = spark.read.format(fmt).load(paths["gold"]).select("id", F.lit(True).alias("in_gold"))
    joined = bronze.join(silver, "id", "full").join(gold, "id", "full")

    def size(c: str):
        # size() of a null list is -1; report it as null
        return F.when(F.col(c) >= 0, F.col(c)).cast("int")

    return joined.select(
        "id",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_bronze", "in_silver", "in_gold")],
        size("n_comments_bronze").alias("n_comments_bronze"),
        size("n_comments_silver").alias("n_comments_silver"),
    )


def resolve_stored_bronze(raw: DataFrame) -> DataFrame:
    """The last write of each id of a stored bronze table, comments parsed back to structs."""
    latest = upsert_by_key(raw, ["id"], "batch_id")
    return latest.withColumn("comments", comments_from_json(F.col("comments")))


def refine_stored_bronze(
    spark: SparkSession, raw: DataFrame, communities: DataFrame, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Rebuild silver and gold from a stored bronze table; returns gold with ``batch_id``."""
    prefixes = welcome_prefixes(communities)
    paths = {layer: layer_path(out_dir, layer) for layer in ("silver", "gold")}
    bronze = resolve_stored_bronze(raw)
    silver_layer(bronze, prefixes if prefixes is not None else communities, carry=["batch_id"]).write.format(
        fmt
    ).mode("overwrite").save(paths["silver"])
    silver = spark.read.format(fmt).load(paths["silver"])
    gold_layer(silver, carry=["batch_id"]).write.format(fmt).mode("overwrite").save(paths["gold"])
    gold = spark.read.format(fmt).load(paths["gold"])
    return gold.select("id", "batch_id", *[c for c in gold.columns if c not in ("id", "batch_id")])


def add_model_field(table: VersionedTable, records: DataFrame, name: str, kind: str = "string") -> None:
    """Let a stored bronze table (flat, one row per id and batch) take a new optional field.

    The stored rows stay as they are and read as null there.  ``records`` are then added as the next
    batch, so that a record stored before is replaced.
    """
    table.add_column(name, kind)
    new = bronze_layer(records, extra={name: kind}).withColumn("comments", comments_to_json(F.col("comments")))
    last = table.read().agg(F.max("batch_id")).first()[0]
    columns = conform_layer(new, BRONZE_FLAT).columns
    table.append(new.select(*columns, name, F.lit(0 if last is None else last + 1).cast("long").alias("batch_id")))


def store_layers(
    records: DataFrame, communities: DataFrame, fmt: str, options: dict[str, str], tables: dict[str, str], batch_id: int = 0
) -> None:
    """Write all three layers of ``records`` to a keyed store that takes exactly their columns."""
    prefixes = welcome_prefixes(communities)
    if prefixes is None:
        raise ValueError("too many welcome prefixes to inline into a plan")
    LayerSink(None, prefixes, fmt=fmt, options=options, flat_comments=True, tables=tables)(records, batch_id)


def declare_layer_tables(address: str, keyspace: str, tables: dict[str, str], buckets: int = 64) -> None:
    """Create the three layer tables in the library's own keyed store."""
    for layer, table in tables.items():
        declare_table(address, keyspace, table, flat(LAYERS[layer]), "id", buckets)
