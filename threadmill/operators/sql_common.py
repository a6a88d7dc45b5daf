"""Shared pieces of the DuckDB statements that restate the reports in SQL.

The statements run over the landed tables registered as views under their own names; they
are the independent statement of what each report returns, used by the test suite.
"""

from __future__ import annotations

from threadmill.functions.text import STOP_WORDS


def sql_text_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOP_WORDS_SQL = sql_text_list(STOP_WORDS)

# Latest retrieval of each post.
LATEST_POSTS = """latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY retrieved_at DESC) AS rn FROM posts
    ) WHERE rn = 1
)"""

# One row per comment_id.
DISTINCT_COMMENTS = """c1 AS (SELECT DISTINCT ON (comment_id) * FROM post_comments)"""

# Non-stub comments with their post's community (latest retrieval).
COMMUNITY_COMMENTS = f"""{LATEST_POSTS},
{DISTINCT_COMMENTS},
cc AS (
    SELECT c1.*, latest.community_id FROM c1 JOIN latest USING (post_id) WHERE NOT c1.is_stub
)"""


def utc_day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400) AS INTEGER))"


def utc_month(col: str) -> str:
    return f"CAST(date_trunc('month', {utc_day(col)}) AS DATE)"


def utc_week(col: str) -> str:
    return f"CAST(date_trunc('week', {utc_day(col)}) AS DATE)"


def ulower(col: str) -> str:
    """Unicode lowercase as Spark computes it: the dotted capital I becomes i + combining dot."""
    return f"lower(replace({col}, 'İ', 'i' || chr(775)))"


def content_tokens(col: str, pattern: str = "[A-Za-z0-9_]+") -> str:
    return f"list_filter(regexp_extract_all({ulower(col)}, '{pattern}'), lambda t: NOT list_contains({STOP_WORDS_SQL}, t))"


def comment_tokens(col: str) -> str:
    stripped = f"regexp_replace({ulower(col)}, 'http\\S+', '', 'g')"
    return f"list_filter(regexp_extract_all({stripped}, '[A-Za-z0-9_]+'), lambda t: NOT list_contains({STOP_WORDS_SQL}, t))"


# ---- JSON rules, restated for DuckDB's JSON functions -----------------------------------------

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_INT_TEXT = "'[+-]?[0-9]+'"
_DEC_TEXT = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def is_json_object(doc: str) -> str:
    return f"coalesce(CASE WHEN json_valid({doc}) THEN json_type({doc}) = 'OBJECT' END, false)"


def lenient_string(doc: str, path: str) -> str:
    jt = f"json_type({doc}, '{path}')"
    return (
        f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"WHEN {jt} IN {_NUM} THEN CAST(json_extract({doc}, '{path}') AS VARCHAR) END"
    )


def lenient_int(doc: str, path: str) -> str:
    jt = f"json_type({doc}, '{path}')"
    return f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) END"


def lenient_double(doc: str, path: str) -> str:
    jt = f"json_type({doc}, '{path}')"
    return f"CASE WHEN {jt} IN {_NUM} THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END"


def lenient_comments(doc: str, path: str = "$.comments") -> str:
    e = "e"
    element = (
        f"CASE WHEN json_type({e}) = 'OBJECT' THEN struct_pack(body := {lenient_string(e, '$.body')}, "
        f"score := {lenient_int(e, '$.score')}, created_utc := {lenient_double(e, '$.created_utc')}) END"
    )
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN "
        f"list_transform(json_extract({doc}, '{path}[*]'), lambda {e}: {element}) END"
    )


def decoded_fields(doc: str) -> str:
    """The seven message fields of JSON text ``doc``, each null unless its type fits."""
    obj = is_json_object(doc)
    parts = {
        "category": lenient_string(doc, "$.category"),
        "title": lenient_string(doc, "$.title"),
        "score": lenient_int(doc, "$.score"),
        "url": lenient_string(doc, "$.url"),
        "created_utc": lenient_double(doc, "$.created_utc"),
        "post_body": lenient_string(doc, "$.post_body"),
        "comments": lenient_comments(doc),
    }
    return ",\n       ".join(f"CASE WHEN {obj} THEN {expr} END AS {name}" for name, expr in parts.items())


def strict_string_ok(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}') = 'VARCHAR', false)"


def strict_int_value(doc: str, path: str) -> str:
    jt = f"json_type({doc}, '{path}')"
    s = f"trim(json_extract_string({doc}, '{path}'))"
    d = f"TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE)"
    return (
        f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) "
        f"WHEN {jt} = 'DOUBLE' AND {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) "
        f"WHEN {jt} = 'VARCHAR' AND regexp_full_match({s}, {_INT_TEXT}) THEN TRY_CAST(TRY_CAST({s} AS HUGEINT) AS INTEGER) END"
    )


def strict_double_value(doc: str, path: str) -> str:
    jt = f"json_type({doc}, '{path}')"
    s = f"trim(json_extract_string({doc}, '{path}'))"
    return (
        f"CASE WHEN {jt} IN {_NUM} THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) "
        f"WHEN {jt} = 'VARCHAR' AND regexp_full_match({s}, {_DEC_TEXT}) THEN TRY_CAST({s} AS DOUBLE) END"
    )


def strict_comments_ok(doc: str, path: str = "$.comments") -> str:
    e = "e"
    ok = (
        f"json_type({e}) = 'OBJECT' AND {strict_string_ok(e, '$.body')} "
        f"AND ({strict_int_value(e, '$.score')}) IS NOT NULL AND ({strict_double_value(e, '$.created_utc')}) IS NOT NULL"
    )
    return (
        f"coalesce(json_type({doc}, '{path}') = 'ARRAY' AND "
        f"len(list_filter(json_extract({doc}, '{path}[*]'), lambda {e}: NOT coalesce({ok}, false))) = 0, false)"
    )


def failed_field(doc: str) -> str:
    """The first failing field of the post model, 'value' when not an object, null when valid."""
    checks = [
        ("category", strict_string_ok(doc, "$.category")),
        ("title", strict_string_ok(doc, "$.title")),
        ("score", f"({strict_int_value(doc, '$.score')}) IS NOT NULL"),
        ("url", strict_string_ok(doc, "$.url")),
        ("created_utc", f"({strict_double_value(doc, '$.created_utc')}) IS NOT NULL"),
        ("post_body", strict_string_ok(doc, "$.post_body")),
        ("comments", strict_comments_ok(doc)),
    ]
    branches = " ".join(f"WHEN NOT ({ok}) THEN '{name}'" for name, ok in checks)
    return f"CASE WHEN NOT {is_json_object(doc)} THEN 'value' {branches} END"


def record_id(topic: str = "topic", partition: str = '"partition"', offset: str = '"offset"') -> str:
    h = f"md5({topic} || ':' || CAST({partition} AS VARCHAR) || ':' || CAST({offset} AS VARCHAR))"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


# One row per distinct topic record, with its value as text.
DISTINCT_RECORDS = """recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *, decode(value) AS t FROM topic_messages
)"""
