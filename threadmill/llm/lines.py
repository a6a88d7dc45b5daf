"""Removing repeated runs of lines with a suffix array over line numbers.

Every line that occurs more than once gets a number; the numbers are the alphabet of a text that
all documents make together.  Prefix doubling ranks the suffixes of that text: in each round the
ranks of two neighbouring windows of 2**k lines give the rank of the window of 2**(k+1) lines.
Suffixes whose first m lines agree have a common prefix of at least m lines and stand next to
each other; such an interval is found by the ranks of the two windows that cover the m lines.
In every interval the first occurrence stays and the lines of all later ones are removed.

A run counts when it has at least ``min_words`` words, so a passage is found however it is cut
into lines, and short lines that recur by chance stay.  Windows that just reach ``min_words``
cover every longer run, so doubling ends at ``min_words`` lines, whatever the length of a text.

Everything is DataFrame code.  Lines that occur once are dropped before the first round.

Results: documents are ordered by id (a null id last), then by a hash of the text; the first
occurrence in this order stays.  A null text stays null, an empty one empty, and a text whose
lines all go becomes empty.  Rows that repeat in id and text count as one document and get the
same result.  Extra columns pass through.  Words are counted as spaces plus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.ranking import global_row_number
from threadmill.session import cut_lineage

MIN_WORDS = 20


def _ranked(df: DataFrame, parts: list[str], rank: str) -> DataFrame:
    """Number the repeated values of ``parts`` in their order; other rows get null."""
    repeated = df.where(F.col(parts[-1]).isNotNull()).groupBy(*parts).count().where("count > 1")
    numbers = global_row_number(repeated.select(*parts), parts, rank)
    return df.join(numbers, parts, "left")


def suffix_ranks(lines: DataFrame, levels: int) -> DataFrame:
    """Add ``rank0`` .. : the rank of the window of 2**k lines that starts at each line.

    ``lines`` has ``doc``, ``line`` and the two hashes ``h1`` and ``h2`` of the line.  Only lines
    that occur more than once are returned, each once; a window that occurs once has no rank.
    """
    ranked = _ranked(lines, ["h1", "h2"], "rank0").where("rank0 is not null").drop("h1", "h2")
    # Rows that repeat are one document: windows must meet each of its lines once.
    ranked = cut_lineage(ranked.dropDuplicates(["doc", "line"]), "suffixes")
    in_doc = Window.partitionBy("doc").orderBy("line")
    for k in range(1, levels):
        half, step = f"rank{k - 1}", 1 << (k - 1)
        behind = F.when(F.lead("line", step).over(in_doc) == F.col("line") + step, F.lead(half, step).over(in_doc))
        pairs = ranked.withColumn("_behind", F.when(F.col(half).isNotNull(), behind))
        ranked = cut_lineage(_ranked(pairs, [half, "_behind"], f"rank{k}").drop("_behind"), "suffixes")
    return ranked


def repeated_windows(ranked: DataFrame, levels: int, min_words: int) -> DataFrame:
    """The windows of lines that just reach ``min_words``, with the key of their interval.

    From each line: the shortest window that reaches ``min_words``, and the longer ones that no
    longer reach it without their first line.  Returns ``doc``, ``line``, ``size``, ``a``, ``b``.
    """
    ranks = [f"rank{k}" for k in range(levels)]
    ahead = Window.partitionBy("doc").orderBy("line").rowsBetween(0, min_words)
    rows = ranked.select(
        "doc", "line", "words", F.collect_list(F.struct("line", "words", F.array(*ranks).alias("ranks"))).over(ahead).alias("next")
    )
    total = F.aggregate(
        F.slice("next", 1, F.col("size")), F.lit(0).cast("long"), lambda s, x: s + x["words"]
    )
    windows = rows.select("*", F.explode(F.sequence(F.lit(1), F.size("next"))).alias("size")).where(
        F.element_at("next", F.col("size"))["line"] == F.col("line") + F.col("size") - 1
    )
    last = F.element_at("next", F.col("size"))["words"]
    windows = windows.withColumn("_total", total).where(
        (F.col("_total") >= min_words)
        & ((F.col("_total") - last < min_words) | (F.col("_total") - F.col("words") < min_words))
    )
    level = F.floor(F.log2(F.col("size").cast("double"))).cast("int")
    half = F.pow(F.lit(2), F.col("level")).cast("int")
    return (
        windows.withColumn("level", level)
        .select(
            "doc",
            "line",
            "size",
            F.element_at(F.element_at("next", 1)["ranks"], F.col("level") + 1).alias("a"),
            F.element_at(F.element_at("next", F.col("size") - half + 1)["ranks"], F.col("level") + 1).alias("b"),
        )
        .where("a is not null and b is not null")
    )


def repeated_lines(df: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """The numbers of the lines to remove from each document: ``doc`` and the array ``lines``."""
    # Windows have at most min_words lines, as every line counts one word at least.
    levels = max(1, min_words.bit_length())
    lines = df.select(
        _document(doc_id, text), F.posexplode(F.split(F.col(text), "\n", -1)).alias("line", "content")
    ).select(
        "doc",
        "line",
        F.xxhash64("content").alias("h1"),
        F.xxhash64(F.lit(1), "content").alias("h2"),
        (F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"),
    )
    windows = cut_lineage(repeated_windows(suffix_ranks(lines, levels), levels, min_words), "suffixes")
    place = F.struct("doc", "line")
    first = windows.groupBy("size", "a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, ["size", "a", "b"]).where(place != F.col("first"))
    gone = later.select("doc", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("gone"))
    return gone.groupBy("doc").agg(F.collect_set("gone").alias("lines"))


def _document(doc_id: str, text: str):
    """What identifies and orders a document: its id, null last, and a hash of its text."""
    return F.struct(
        F.col(doc_id).isNull().alias("unknown"),
        F.coalesce(F.col(doc_id), F.lit(0)).alias("id"),
        F.xxhash64(text).alias("hash"),
    ).alias("doc")


def remove_repeated_lines(
    df: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text", removed: str = "removed_lines"
) -> DataFrame:
    """Remove later copies of repeated runs of lines from ``text``; add the number removed."""
    # Names of its own keep the join apart from extra columns.
    gone = repeated_lines(df, doc_id, text, min_words).select(F.col("doc").alias("_doc"), F.col("lines").alias("_lines"))
    rows = df.join(gone, _document(doc_id, text) == F.col("_doc"), "left")
    kept = F.filter(F.split(F.col(text), "\n", -1), lambda _, i: ~F.array_contains("_lines", i))
    columns = [
        F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(c)
        if c.lower() == text.lower()
        else F.col(c)
        for c in df.columns
        if c.lower() != removed.lower()
    ]
    return rows.select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).alias(removed))
