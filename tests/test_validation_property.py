"""Validation against a plain-Python statement of the post model, on random messages.

The messages are generated here from a fixed seed; none is real data.
"""

import json
import random
import re

from threadmill.operators import messages
from threadmill.schemas import MESSAGE_FIELDS, TOPIC_ENVELOPE

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DEC_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LO, HI = -(2**31), 2**31 - 1


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if LO <= v <= HI else None
    if isinstance(v, float):
        return int(v) if v.is_integer() and LO <= v <= HI else None
    if isinstance(v, str) and INT_TEXT.fullmatch(v.strip(" ")):
        n = int(v.strip(" "))
        return n if LO <= n <= HI else None
    return None


def as_time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int | float):
        return float(v)
    if isinstance(v, str) and DEC_TEXT.fullmatch(v.strip(" ")):
        return float(v.strip(" "))
    return None


def first_failure(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return "value", None
    if not isinstance(doc, dict):
        return "value", None
    for name in MESSAGE_FIELDS:
        v = doc.get(name)
        if name in ("category", "title", "url", "post_body"):
            ok = isinstance(v, str)
        elif name == "score":
            ok = as_int(v) is not None
        elif name == "created_utc":
            ok = as_time(v) is not None
        else:
            ok = isinstance(v, list) and all(
                isinstance(c, dict)
                and isinstance(c.get("body"), str)
                and as_int(c.get("score")) is not None
                and as_time(c.get("created_utc")) is not None
                for c in v
            )
        if not ok:
            return name, None
    return None, as_int(doc["score"])


def random_value(rnd, kind):
    choices = {
        "str": lambda: rnd.choice(["", "text", "Ünïcode ✓", "12", "a\nb"]),
        "int": lambda: rnd.choice([0, 7, -3, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 10**12]),
        "float": lambda: rnd.choice([12.0, 1.5, -2.0, 1e3, 2147483647.0, 2147483648.0, 0.25]),
        "numtext": lambda: rnd.choice(["12", "-4", "+5", "1.5", "1e3", ".5", "abc", "", "99999999999"]),
        "other": lambda: rnd.choice([None, True, False, [], [1], {}, {"a": 1}]),
    }
    return choices[kind]()


def random_comment(rnd):
    if rnd.random() < 0.05:
        return rnd.choice([5, "x", None, []])
    c = {}
    for key, good in (("body", "str"), ("score", "int"), ("created_utc", "float")):
        r = rnd.random()
        if r < 0.06:
            continue
        kind = good if r < 0.8 else rnd.choice(["str", "int", "float", "numtext", "other"])
        c[key] = random_value(rnd, kind)
    return c


def random_message(rnd):
    r = rnd.random()
    if r < 0.03:
        return rnd.choice(["nope", "", "[1, 2]", '"text"', '{"cut": ', "null", "12"])
    doc = {}
    good = {"category": "str", "title": "str", "url": "str", "post_body": "str", "score": "int", "created_utc": "float"}
    for name in MESSAGE_FIELDS:
        r = rnd.random()
        if r < 0.04:
            continue
        if name == "comments":
            doc[name] = [random_comment(rnd) for _ in range(rnd.randint(0, 4))] if r < 0.9 else random_value(rnd, "other")
            continue
        kind = good[name] if r < 0.75 else rnd.choice(["str", "int", "float", "numtext", "other"])
        doc[name] = random_value(rnd, kind)
    if rnd.random() < 0.2:
        doc["unknown"] = 1
    items = list(doc.items())
    if rnd.random() < 0.3:
        rnd.shuffle(items)
    return json.dumps(dict(items), ensure_ascii=rnd.random() < 0.5)


def test_validation_matches_python_statement(spark):
    rnd = random.Random(20260101)
    texts = [random_message(rnd) for _ in range(1500)]
    rows = [(None, t.encode("utf-8"), "forum-posts", 0, i, None, 0) for i, t in enumerate(texts)]
    checked = messages.validate_messages(spark.createDataFrame(rows, TOPIC_ENVELOPE), keep=["offset"])
    got = {r["offset"]: (r["failed_field"], r["message"]["score"] if r["message"] else None) for r in checked.collect()}
    mismatches = [(texts[i], got[i], first_failure(texts[i])) for i in range(len(texts)) if got[i] != first_failure(texts[i])]
    assert not mismatches, mismatches[:5]
    assert sum(1 for v in got.values() if v[0] is None) > 20


def test_encode_decode_round_trip_on_random_valid_messages(spark):
    from pyspark.sql import functions as F

    rnd = random.Random(7)
    texts = [t for t in (random_message(rnd) for _ in range(3000)) if first_failure(t)[0] is None]
    assert len(texts) > 50
    rows = [(None, t.encode("utf-8"), "forum-posts", 0, i, None, 0) for i, t in enumerate(texts)]
    recs = spark.createDataFrame(rows, TOPIC_ENVELOPE)
    encoded = messages.encode_messages(recs)
    decoded = messages.decode_messages(encoded.select("partition", "offset", F.encode("value", "UTF-8").alias("value")))
    normalized = messages.validate_messages(recs, keep=["offset"]).select("offset", "message.*")
    got = {r["offset"]: tuple(r)[2:] for r in decoded.collect()}
    want = {r["offset"]: tuple(r)[1:] for r in normalized.collect()}
    assert got == want
