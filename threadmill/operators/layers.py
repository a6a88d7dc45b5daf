"""The three refinement layers: bronze (decoded, with ids), silver (cleaned), gold (tokens).

Each layer is one projection over the previous one, with no shuffle between them, so the same
functions serve a batch job and every micro-batch of a stream.  Comments stay nested from
bronze to gold; JSON text is produced only by flat sinks (see ``comments_to_json``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as tx
from threadmill.functions.message_json import decode_comment_list
from threadmill.functions.time import instant
from threadmill.operators.messages import assign_row_id, decode_messages, distinct_records
from threadmill.schemas import BRONZE, GOLD, SILVER

# Welcome prefixes are inlined into the plan as a literal set when there are at most this
# many; beyond it the boilerplate filter runs as an equi-join on body prefixes instead.
INLINE_PREFIX_LIMIT = 10_000


# ---- bronze ----------------------------------------------------------------------------------


def bronze_layer(
    records: DataFrame, deduplicate: bool = True, carry: Sequence[str] = (), extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Decode every record into a bronze row with a stable id; nothing is filtered.

    A record delivered twice gives one row; a value that does not parse gives a row of nulls.
    ``carry`` names columns of the topic position passed through after the bronze ones; ``extra``
    maps optional fields that the post model has gained to their types.
    """
    if deduplicate:
        records = distinct_records(records)
    decoded = decode_messages(assign_row_id(records), keep=["id", *carry], extra=extra)
    return decoded.select(*BRONZE.names, *carry, *(extra or ()))


def comments_to_json(comments: Column) -> Column:
    """Comment list to JSON text for a flat store: [] stays [], null stays null."""
    return F.to_json(comments)


def comments_from_json(text: Column) -> Column:
    """Stored comment JSON text back to a list of (body, score, created_utc)."""
    return decode_comment_list(text)


# ---- silver ----------------------------------------------------------------------------------


def welcome_prefixes(communities: DataFrame, limit: int = INLINE_PREFIX_LIMIT) -> list[str] | None:
    """The distinct non-null welcome prefixes, or None when there are more than ``limit``."""
    prefixes = communities.where(F.col("welcome_prefix").isNotNull()).select("welcome_prefix").distinct()
    rows = prefixes.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def drop_boilerplate(comments: Column, prefixes: Sequence[str]) -> Column:
    """Drop comments whose body starts with any prefix (exact, case-sensitive).

    A null body is dropped too; order is kept; a null list stays null.
    """
    prefixes = list(prefixes)

    def keep(c: Column) -> Column:
        return F.coalesce(~tx.starts_with_any(c["body"], prefixes), F.lit(False))

    return F.filter(comments, keep)


def rows_opening_with_prefix(rows: DataFrame, key: Sequence[str], text: str, prefixes: DataFrame) -> DataFrame:
    """The ``key`` columns of rows whose ``text`` starts with any ``welcome_prefix``.

    An equi-join on the text's head for every prefix length that occurs, so no row is
    compared with every prefix.  The distinct lengths are few (bounded by the longest prefix).
    """
    lengths = sorted(r[0] for r in prefixes.select(F.length("welcome_prefix")).distinct().collect())
    heads = F.array(*[F.substring(text, 1, n) for n in lengths]) if lengths else F.array().cast("array<string>")
    candidates = rows.where(F.col(text).isNotNull()).select(*key, F.explode(heads).alias("_head"))
    table = prefixes.select(F.col("welcome_prefix").alias("_head")).distinct()
    return candidates.join(table, "_head", "left_semi").select(*key).distinct()


def drop_boilerplate_by_join(rows: DataFrame, prefixes: DataFrame, key: str = "id") -> DataFrame:
    """``drop_boilerplate`` for an unbounded prefix table: an equi-join on body prefixes.

    Each comment is matched against the prefixes of every length that occurs in the prefix
    table, so the join stays an equi-join and no comment is compared with every prefix.
    """
    exploded = rows.select(key, F.posexplode_outer("comments").alias("_pos", "_c"))
    bodies = exploded.select(key, "_pos", F.col("_c.body").alias("_body"))
    hits = rows_opening_with_prefix(bodies, [key, "_pos"], "_body", prefixes)
    kept = (
        exploded.where(F.col("_c.body").isNotNull())
        .join(hits, [key, "_pos"], "left_anti")
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "_c"))).alias("_kept"))
    )
    cleaned = rows.join(kept, key, "left").withColumn(
        "comments",
        F.when(F.col("comments").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.transform("_kept", lambda s: s["_c"]), F.filter("comments", lambda c: F.lit(False)))
        ),
    )
    return cleaned.drop("_kept")


def strip_comment_links(comments: Column, enabled: bool = True) -> Column:
    """Delete links ('http' + non-white-space) from every comment body; other fields stay."""
    if not enabled:
        return comments
    return F.transform(comments, lambda c: c.withField("body", tx.strip_links(c["body"])))


def normalize_timestamp(created_utc: Column) -> Column:
    """Epoch seconds (a 64-bit double) to a UTC instant in whole seconds.

    Null stays null, and a time outside the years 1 to 9999 becomes null.
    """
    return F.date_trunc("second", instant(created_utc))


def silver_layer(
    bronze: DataFrame,
    prefixes: Sequence[str] | DataFrame,
    strip_links: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean bronze rows: drop boilerplate comments, strip comment links, timestamp the post.

    ``prefixes`` is the welcome-prefix list, or a communities DataFrame when the list may be
    too large to inline.  A row always stays, with or without comments.  ``carry`` names
    extra columns passed through unchanged after the silver ones.
    """
    if isinstance(prefixes, DataFrame):
        inline = welcome_prefixes(prefixes)
        if inline is None:
            table = prefixes.where(F.col("welcome_prefix").isNotNull())
            bronze = drop_boilerplate_by_join(bronze, table)
            comments = F.col("comments")
        else:
            comments = drop_boilerplate(F.col("comments"), inline)
    else:
        comments = drop_boilerplate(F.col("comments"), prefixes)
    return bronze.select(
        "id",
        "category",
        "title",
        "score",
        "url",
        "post_body",
        strip_comment_links(comments, strip_links).alias("comments"),
        normalize_timestamp(F.col("created_utc")).alias("created"),
        *carry,
    ).select(*SILVER.names, *carry)


# ---- gold ------------------------------------------------------------------------------------


def lowercase_body(post_body: Column) -> Column:
    """The post body in Unicode lowercase; punctuation, links and accents stay."""
    return tx.lowercase(post_body)


def tokenize_body(cleaned_body: Column, pattern: str = tx.ASCII_WORD) -> Column:
    """Maximal word runs of a lowercased body (ASCII letters, digits, underscore by default)."""
    return tx.word_tokens(cleaned_body, pattern)


def remove_stop_words(tokens: Column, words: Sequence[str] = tx.STOP_WORDS) -> Column:
    """Tokens without the stop words, order and repeats kept."""
    return tx.drop_stop_words(tokens, words)


def lowercase_comments(comments: Column) -> Column:
    """Each comment as (score, created_utc, body lowercased)."""
    return F.transform(
        comments,
        lambda c: F.struct(
            c["score"].alias("score"), c["created_utc"].alias("created_utc"), tx.lowercase(c["body"]).alias("body")
        ),
    )


def tokenize_comments(
    comments: Column, pattern: str = tx.ASCII_WORD, words: Sequence[str] = tx.STOP_WORDS
) -> Column:
    """Each comment as (score, created_utc, lowercase body, content tokens)."""
    return F.transform(
        comments,
        lambda c: F.struct(
            c["score"].alias("score"),
            c["created_utc"].alias("created_utc"),
            tx.lowercase(c["body"]).alias("body"),
            tx.comment_tokens(c["body"], pattern, words).alias("tokens"),
        ),
    )


def project_gold(df: DataFrame) -> DataFrame:
    """Keep exactly the gold columns, in order: no post body, url, time or scratch columns."""
    return df.select(*GOLD.names)


def gold_layer(
    silver: DataFrame,
    comment_tokens: bool = True,
    pattern: str = tx.ASCII_WORD,
    words: Sequence[str] = tx.STOP_WORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Prepare silver rows for topic modeling.

    ``cleaned_post_body`` is the lowercased body and ``cleaned_post_body_tokens`` its content
    tokens; every comment gets its own tokens.  With ``comment_tokens=False`` the comments are
    only lowercased, with null tokens.
    """
    cleaned = lowercase_body(F.col("post_body"))
    if comment_tokens:
        comments = tokenize_comments(F.col("comments"), pattern, words)
    else:
        comments = F.transform(
            lowercase_comments(F.col("comments")),
            lambda c: c.withField("tokens", F.lit(None).cast("array<string>")),
        )
    return silver.select(
        "id",
        "category",
        "title",
        "score",
        comments.alias("comments"),
        cleaned.alias("cleaned_post_body"),
        remove_stop_words(tokenize_body(cleaned, pattern), words).alias("cleaned_post_body_tokens"),
        *carry,
    ).select(*GOLD.names, *carry)
