"""Mixing documents of several sources to target weights by weighted fair queueing.

Each source's documents are shuffled; a document's virtual finish time is the number of its
source's words up to and with it, divided by the source's target.  The mix takes documents in
order of finish time until the total budget is used, so every source nears its target at the
same time.  A source whose target is above its size is read again, up to a stated number of
times.

Everything is DataFrame code.  Running sums are taken over range-partitioned rows with one
offset per partition, so a source with a third of all rows is spread over many tasks.

Results: a null or empty text has size 0 and adds nothing; a null source is a source of its
own, ordered last; repeated rows are documents of their own.  An empty table gives no rows.
Extra columns are dropped.  The shuffle depends only on the document's id and size and on
``seed``, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and with this one, and a unique ``row``."""
    placed = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    )
    placed = cut_lineage(placed, "mixing")
    parts = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_part").orderBy("row"))
    # One row per partition: its number bounds the broadcast.
    return placed.withColumn("_within", within).join(F.broadcast(offsets), "_part").select(
        *df.columns, "row", (F.col("_before") + F.col("_within")).alias(name)
    )


def source_targets(sizes: DataFrame, weights: Sequence[int], repeats: int) -> DataFrame:
    """The target of each source: its weight's share of all words, at most ``repeats`` times its size.

    ``sizes`` has a row per source: ``source`` and ``source_size``.  What a source can't take is
    shared among the others by weight: the target is the smaller of the cap and weight times one
    common level, which is found by going through the sources in order of cap over weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumns(
        {
            "weight": F.get(table, (F.row_number().over(by_name) - 1) % len(weights)),
            "words_before": F.coalesce(
                F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "cap": repeats * F.col("source_size"),
        }
    )
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(rest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - capped) / F.sum("weight").over(rest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    first = F.min(F.when(fits, F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())
    return levels.withColumn("common", first["level"]).select(
        "source",
        "source_size",
        "words_before",
        F.coalesce(F.least(F.col("cap").cast("double"), F.col("common") * F.col("weight")), F.lit(0.0)).alias("target"),
    )


def text_size(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def place(seed: int, doc_id: str, size: str) -> list[Column]:
    """What the documents of a source are shuffled by."""
    return [F.xxhash64(F.lit(seed), doc_id, size).alias("hash"), F.col(doc_id).alias("doc_id"), F.col(size).alias("size")]


def _queue(
    df: DataFrame, weights: Sequence[int], repeats: int, seed: int, doc_id: str, text: str, source: str
) -> tuple[DataFrame, list[Column]]:
    """Every document with its place in its source, and for each reading whether the mix takes it."""
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), text_size(text).alias("size"))
    shuffled = [F.col("source").asc_nulls_last(), *place(seed, "doc_id", "size")]
    docs = cut_lineage(running_total(docs, shuffled, "size", "words"), "mixing")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, repeats), "mixing")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    queued = docs.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("words", F.col("words") - F.col("words_before"))
    # Finish time of the n-th reading of a document.
    finish = lambda n: F.try_divide(n * F.col("source_size") + F.col("words"), F.col("target"))
    read = (
        queued.where("size > 0 and target > 0")
        .withColumnRenamed("row", "doc_row")
        .select("doc_row", "size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), finish)).alias("finish"))
    )
    taken = running_total(read, ["finish", "doc_row"], "size", "total").where(F.col("total") <= budget)
    last = taken.agg(F.max(F.struct("finish", "doc_row")).alias("last")).first()["last"]
    readings = []
    for n in range(repeats if last else 0):
        at = finish(n)
        inside = (at < last["finish"]) | ((at == last["finish"]) & (F.col("row") <= last["doc_row"]))
        readings.append((F.col("size") > 0) & (F.col("target") > 0) & inside)
    return queued, readings


def mix_sources(
    df: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources, in code point order, take the weights in turn.  Returns ``doc_id``, ``size`` in
    words, ``source``, ``source_size``, ``target`` and ``taken`` (the words that the mix takes,
    repeats counted).
    """
    queued, readings = _queue(df, weights, repeats, seed, doc_id, text, source)
    count = sum((F.when(taken, 1).otherwise(0) for taken in readings), F.lit(0))
    return queued.select(
        "doc_id", "size", "source", "source_size", "target", (F.col("size") * count).cast("long").alias("taken")
    )


def with_times_taken(
    df: DataFrame,
    name: str,
    weights: Sequence[int] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add how many times the mix takes each document, as ``name``; ``doc_id`` must tell all rows apart.

    Each reading takes a source's documents from the first one on, in shuffled order, so the last
    one taken tells for all of them, and whole documents are not moved.
    """
    queued, readings = _queue(df, weights, repeats, seed, doc_id, text, source)
    here = F.struct(*place(seed, "doc_id", "size"))
    lasts = F.array(*[F.max(F.when(taken, here)) for taken in readings]) if readings else F.array()
    ends = cut_lineage(queued.groupBy(F.col("source").alias(f"{name}_source")).agg(lasts.alias(f"{name}_lasts")), "mixing")
    sized = df.withColumn(f"{name}_size", text_size(text))
    here = F.struct(*place(seed, doc_id, f"{name}_size"))
    reached = [F.when(here <= F.col(f"{name}_lasts")[n], 1).otherwise(0) for n in range(len(readings))]
    times = F.when(F.col(f"{name}_size") > 0, sum(reached, F.lit(0))).otherwise(0)
    joined = sized.join(ends, F.col(source).eqNullSafe(F.col(f"{name}_source")))
    return joined.select(*df.columns, times.alias(name))
