"""Rules for reading post messages out of JSON text, on Spark's variant type.

A message is parsed once into a struct that holds a variant for each scalar field and one for
each comment, so that no limit on a single variant's size applies to a whole message.  Text is
read as the first of two list elements, the second holding a mark that no text can know: text
that holds anything behind its JSON value gives another list and is refused.  Of a repeated key the last value counts.

Two readers share this parse:

* the lenient decoder of the layers: a field takes its key's value when the JSON type fits
  the declared type, and is null otherwise, exactly as a typed JSON reader would leave it;
* the strict validator of the post model: every field present and well typed, integers may
  come as ``12.0`` or ``"12"``, times as numbers or numeric text, one bad comment rejects the
  whole post.  It yields the first failing field, a reason and the normalized values.

Array lambdas are evaluated without common-subexpression elimination, so comment fields are
extracted and typed once per element by chained ``transform`` steps, each building on the
struct the previous one produced.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.schemas import MESSAGE_FIELDS

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_COMMENT_KEYS = (("body", "b"), ("score", "s"), ("created_utc", "c"))


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MESSAGE = ", ".join(f"{name}: {'array<variant>' if name == 'comments' else 'variant'}" for name in MESSAGE_FIELDS)


# The mark behind each text, made anew in every process.
_END_KEY, _END = "_end", uuid.uuid4().hex


def _parse_as(text: Column, schema: str, mark: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{mark}]")), f"array<{schema}>", _STRICT_JSON)


def _only_value(parsed: Column, mark: Column) -> Column:
    """The parsed value, when the text held one value and nothing else; ``mark`` is read behind it."""
    return F.when((F.size(parsed) == 2) & (mark == _END), F.get(parsed, F.lit(0)))


def with_message(df: DataFrame, text: str, out: str = "_v", extra: Sequence[str] = ()) -> DataFrame:
    """Add column ``out``: the fields of the JSON object in ``text``; null when it is none.

    ``extra`` names keys to read beside those of the post model.
    """
    fields = ", ".join([_MESSAGE, *[f"`{name}`: variant" for name in extra]])
    parsed = df.withColumn("_parsed", _parse_as(F.col(text), f"struct<{fields}, {_END_KEY}: string>", f'{{"{_END_KEY}":"{_END}"}}'))
    mark = F.get("_parsed", F.lit(1))[_END_KEY]
    return parsed.withColumn(out, _only_value(F.col("_parsed"), mark)).drop("_parsed")


def _get(v: Column, key: str) -> Column:
    """The variant under ``key``; SQL null when the key is absent or ``v`` is no object."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a variant holding a JSON object (walks the value to name its type)."""
    return F.coalesce(_type(v).startswith("OBJECT"), F.lit(False))


def _is_int(t: Column) -> Column:
    return t.isin(_INT_TYPES)


def _is_number(t: Column) -> Column:
    return _is_int(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


# ---- field rules, given a field's variant and its type name ------------------------------------


def lenient_string(x: Column, t: Column) -> Column:
    return F.when(t == "STRING", F.variant_get(x, "$", "string")).when(_is_number(t), F.to_json(x))


def lenient_int(x: Column, t: Column) -> Column:
    return F.when(_is_int(t), F.try_variant_get(x, "$", "int"))


def lenient_double(x: Column, t: Column) -> Column:
    return F.when(_is_number(t), F.try_variant_get(x, "$", "double"))


def strict_string(x: Column, t: Column) -> tuple[Column, Column]:
    ok = F.coalesce(t == "STRING", F.lit(False))
    return ok, F.when(ok, F.variant_get(x, "$", "string"))


def strict_int(x: Column, t: Column) -> tuple[Column, Column]:
    text = F.trim(F.try_variant_get(x, "$", "string"))
    number = F.when(_is_number(t), F.try_variant_get(x, "$", "decimal(38,18)"))
    from_text = F.when((t == "STRING") & text.rlike(_INTEGER_TEXT), text.try_cast("decimal(38,0)"))
    cand = F.coalesce(number, from_text.cast("decimal(38,18)"))
    ok = F.coalesce(
        cand.isNotNull() & (cand == F.floor(cand)) & cand.between(INT32_MIN, INT32_MAX), F.lit(False)
    )
    return ok, F.when(ok, cand.cast("int"))


def strict_double(x: Column, t: Column) -> tuple[Column, Column]:
    text = F.trim(F.try_variant_get(x, "$", "string"))
    number = F.when(_is_number(t), F.try_variant_get(x, "$", "double"))
    from_text = F.when((t == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    cand = F.coalesce(number, from_text)
    ok = F.coalesce(cand.isNotNull(), F.lit(False))
    return ok, F.when(ok, cand)


# ---- comment lists -----------------------------------------------------------------------------


def typed_comments(items: Column) -> Column:
    """Each element as struct(obj, b, bt, s, st, c, ct): field variants and type names, once."""
    parts = F.transform(
        items,
        lambda e: F.struct(is_object(e).alias("obj"), *[_get(e, key).alias(short) for key, short in _COMMENT_KEYS]),
    )
    return F.transform(
        parts,
        lambda r: F.struct(
            r["obj"].alias("obj"),
            *[col for _, short in _COMMENT_KEYS for col in (r[short].alias(short), _type(r[short]).alias(short + "t"))],
        ),
    )


def lenient_comments(items: Column) -> Column:
    return F.transform(
        typed_comments(items),
        lambda r: F.when(
            r["obj"],
            F.struct(
                lenient_string(r["b"], r["bt"]).alias("body"),
                lenient_int(r["s"], r["st"]).alias("score"),
                lenient_double(r["c"], r["ct"]).alias("created_utc"),
            ),
        ),
    )


def checked_comments(items: Column) -> Column:
    """The listed comments checked element by element: struct(ok, body, score, created_utc)."""

    def check(r):
        body_ok, body = strict_string(r["b"], r["bt"])
        score_ok, score = strict_int(r["s"], r["st"])
        time_ok, created = strict_double(r["c"], r["ct"])
        return F.struct(
            (r["obj"] & body_ok & score_ok & time_ok).alias("ok"),
            body.alias("body"),
            score.alias("score"),
            created.alias("created_utc"),
        )

    return F.transform(typed_comments(items), check)


# ---- whole messages ----------------------------------------------------------------------------


_LENIENT = {"string": lenient_string, "int": lenient_int, "double": lenient_double}


def decode_fields(v: Column, extra: Mapping[str, str] | None = None) -> list[Column]:
    """The seven fields of a parsed message, each null unless its JSON type fits.

    ``extra`` gives further keys and their types (string, int or double).
    """
    scalar = {"category": lenient_string, "title": lenient_string, "score": lenient_int, "url": lenient_string,
              "created_utc": lenient_double, "post_body": lenient_string}
    out = []
    for name in MESSAGE_FIELDS:
        x = v[name]
        value = lenient_comments(x) if name == "comments" else scalar[name](x, _type(x))
        out.append(value.alias(name))
    return out + [_LENIENT[kind](v[name], _type(v[name])).alias(name) for name, kind in (extra or {}).items()]


def decode_comment_list(text: Column) -> Column:
    """Stored comment JSON text to ``array<struct<body, score, created_utc>>``.

    Null, or text that is not a JSON array, gives null; a missing key or a value of another
    type gives null for that field; extra keys are ignored; order is kept.
    """
    parsed = _parse_as(text, "array<variant>", f'["{_END}"]')
    mark = F.try_variant_get(F.get(F.get(parsed, F.lit(1)), F.lit(0)), "$", "string")
    return lenient_comments(_only_value(parsed, mark))


_STRICT = {
    "category": strict_string,
    "title": strict_string,
    "score": strict_int,
    "url": strict_string,
    "created_utc": strict_double,
    "post_body": strict_string,
}

_WANTED = {
    "category": "a string",
    "title": "a string",
    "score": "a 32-bit integer",
    "url": "a string",
    "created_utc": "a number",
    "post_body": "a string",
    "comments": "a list of valid comments (body string, integer score, numeric time)",
}


def validation(text: Column, v: Column, checked: Column) -> Column:
    """Validate a parsed message against the post model.

    ``v`` holds the fields of the JSON object in ``text`` and ``checked`` is
    ``checked_comments`` of its comments, computed once beforehand.  Returns
    ``struct<valid, failed_field, reason, message>`` where ``message`` holds the normalized
    seven fields of a valid post.  ``failed_field`` is 'value' when the value is not a JSON
    object, else the first failing field in schema order.
    """
    checks = {}
    for name in MESSAGE_FIELDS:
        if name == "comments":
            ok = F.coalesce(checked.isNotNull() & F.forall(checked, lambda c: c["ok"]), F.lit(False))
            value = F.transform(
                checked,
                lambda c: F.struct(c["body"].alias("body"), c["score"].alias("score"), c["created_utc"].alias("created_utc")),
            )
            checks[name] = (ok, F.when(ok, value))
        else:
            x = v[name]
            checks[name] = _STRICT[name](x, _type(x))
    # Only rejected texts are parsed again, to name the reason.
    again = F.try_parse_json(text)
    failed = F.when(v.isNull(), F.lit("value"))
    reason = F.when(
        v.isNull(),
        F.when(again.isNull(), F.lit("value: null, empty or not JSON")).otherwise(F.lit("value: not a JSON object")),
    )
    for name in MESSAGE_FIELDS:
        ok = checks[name][0]
        present = (_get(again, name) if name == "comments" else v[name]).isNotNull()
        failed = failed.when(~ok, F.lit(name))
        reason = reason.when(
            ~ok,
            F.when(present, F.lit(f"{name}: not {_WANTED[name]}")).otherwise(F.lit(f"{name}: missing")),
        )
    valid = failed.isNull()
    message = F.when(valid, F.struct(*[checks[name][1].alias(name) for name in MESSAGE_FIELDS]))
    return F.struct(
        valid.alias("valid"), failed.alias("failed_field"), reason.alias("reason"), message.alias("message")
    )


def with_validation(df: DataFrame, text: str, out: str = "_check") -> DataFrame:
    """Add column ``out`` = validation of the JSON text in column ``text``.

    The parse and the checked comment list are projected first, so neither is computed twice.
    """
    parsed = with_message(df, text)
    parsed = parsed.withColumn("_checked", checked_comments(F.col("_v.comments")))
    checked = parsed.withColumn(out, validation(F.col(text), F.col("_v"), F.col("_checked")))
    return checked.drop("_v", "_checked")
