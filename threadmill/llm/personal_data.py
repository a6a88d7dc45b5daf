"""Personal data in texts: base patterns, and a semi-Markov conditional random field beside them.

The base patterns find e-mail addresses, IP addresses, card numbers that pass the Luhn check and
international phone numbers.  The random field looks at the passages that hold a digit or an @,
word by word.  It scores whole candidate spans of up to ``MAX_WORDS`` words by their shape,
number of digits and checksum, and dynamic programming chooses boundaries and kinds together.
It learns from the base finds of a bounded sample, also written with other separators, so it
finds forms that the patterns miss.  Its spans are added where no base span lies.

Results: ``find`` adds an array of (kind, start, end, base) in code points, end exclusive,
ordered by kind as in ``KINDS`` and start.  Null and empty texts have an empty array.  Texts are
read whole, in time that grows with their length.  Extra columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 4
# Passages to learn from, at most.
TRAINING_PASSAGES = 2_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
_WORD = r"[^\s0-9@]*+[0-9@]\S*+"
_PASSAGE = re.compile(rf"(?<!\S){_WORD}(?:\s{_WORD})*+")
_EDGE = ".,;:!?\"'"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """The finds of the base patterns as (place in ``KINDS``, start, end)."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        # Without their zeros first: Python refuses to read numbers of thousands of digits.
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def passage_words(passage: str) -> list[tuple[int, int]]:
    """The words of a passage without signs at their edges."""
    out = []
    for m in re.finditer(r"\S+", passage):
        word = m[0].rstrip(_EDGE)
        start = m.start() + len(word) - len(word.lstrip(_EDGE))
        out.append((start, max(start, m.start() + len(word))))
    return out


def span_features(span: str) -> list[str]:
    """What the random field sees of a whole candidate span."""
    digits = _NO_DIGIT.sub("", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))[:40]
    checked = 13 <= len(digits) <= 19 and luhn(digits)
    parts = span.split(".")
    address = len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return ["any", f"shape {shape}", f"digits {min(len(digits), 20)}", f"checked {checked}", f"address {address}"]


class SemiMarkovField:
    """Chooses the spans of a passage and their kinds; weights are per kind and feature."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        self.weights = weights or {}
        self.none = np.zeros(len(KINDS))

    def candidates(self, passage: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
        """Number of words, and candidate spans as (first word, end word, start, end, features)."""
        words = passage_words(passage)
        spans = [
            (i, j + 1, words[i][0], words[j][1])
            for i in range(len(words))
            for j in range(i, min(i + MAX_WORDS, len(words)))
            if words[i][0] < words[j][1]
        ]
        return len(words), [(*s, span_features(passage[s[2] : s[3]])) for s in spans]

    def score(self, features: list[str]) -> np.ndarray:
        return sum((self.weights.get(f, self.none) for f in features), self.none)

    def learn(self, examples: list[tuple[int, list, set]], passes: int = 5, rate: float = 0.3) -> None:
        """Maximise the likelihood of the right segmentations, passage by passage.

        An example is the number of words, the candidates and the right (candidate, kind) pairs.
        The probability of each candidate comes from sums over all segmentations of the words
        before it and after it.
        """
        for _ in range(passes):
            for n, spans, right in examples:
                scores = [self.score(s[4]) for s in spans]
                before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                before[0] = after[n] = 0
                ending: list[list[int]] = [[] for _ in range(n + 1)]
                starting: list[list[int]] = [[] for _ in range(n + 1)]
                for c, s in enumerate(spans):
                    ending[s[1]].append(c)
                    starting[s[0]].append(c)
                totals = [np.logaddexp.reduce(s) for s in scores]
                for i in range(1, n + 1):
                    before[i] = np.logaddexp.reduce([before[i - 1], *(before[spans[c][0]] + totals[c] for c in ending[i])])
                for i in range(n - 1, -1, -1):
                    after[i] = np.logaddexp.reduce([after[i + 1], *(after[spans[c][1]] + totals[c] for c in starting[i])])
                for c, s in enumerate(spans):
                    step = -np.exp(before[s[0]] + scores[c] + after[s[1]] - before[n])
                    for kind in range(len(KINDS)):
                        step[kind] += (c, kind) in right
                    if np.abs(step).max() > 1e-3:
                        for f in s[4]:
                            self.weights[f] = self.weights.get(f, self.none) + rate * step

    def spans(self, passage: str) -> list[tuple[int, int, int]]:
        """The best segmentation's spans as (kind, start, end)."""
        n, spans = self.candidates(passage)
        best: list[tuple[float, tuple | None]] = [(0.0, None)]
        by_end: dict[int, list] = {}
        for s in spans:
            by_end.setdefault(s[1], []).append(s)
        for i in range(1, n + 1):
            choice = (best[i - 1][0], None)
            for s in by_end.get(i, ()):
                score = self.score(s[4])
                kind = int(score.argmax())
                if best[s[0]][0] + score[kind] > choice[0]:
                    choice = (best[s[0]][0] + score[kind], (s[0], kind, s[2], s[3]))
            best.append(choice)
        out, i = [], n
        while i:
            chosen = best[i][1]
            if chosen:
                out.append(chosen[1:])
            i = chosen[0] if chosen else i - 1
        return out


def _variants(kind: int, span: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """The same find as other people write it, and card numbers that are none for a wrong digit."""
    if kind == 2:
        digits = _NO_DIGIT.sub("", span)
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        for number, right in ((digits, True), (wrong, False)):
            for written in (number, ".".join(number[i : i + 4] for i in range(0, len(number), 4))):
                yield written, [(kind, 0, len(written))] if right else []
    if kind == 3:
        for written in (span[1:], "00" + span[1:]):
            yield written, [(kind, 0, len(written))]


def train(df: DataFrame, text: str = "text", limit: int = TRAINING_PASSAGES) -> dict[str, np.ndarray]:
    """Learn the random field from base finds in an even sample of about ``limit`` passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [m[0] for t in batch.column(0).to_pylist() if t for m in _PASSAGE.finditer(t) if len(m[0]) < 200]
            yield pa.RecordBatch.from_pydict({"passage": pa.array(passages, pa.string())})

    rows = df.select(text).where(F.col(text).isNotNull())
    share = min(1.0, 2.0 * limit / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000))
    passages = sample.mapInArrow(run, "passage string").distinct().orderBy(F.xxhash64("passage")).limit(limit)
    field, examples = SemiMarkovField(), []
    for (passage,) in passages.collect():
        found = base_spans(passage)
        for p, finds in [(passage, found), *(v for k, s, e in found for v in _variants(k, passage[s:e]))]:
            n, spans = field.candidates(p)
            places = {(s[2], s[3]): c for c, s in enumerate(spans)}
            examples.append((n, spans, {(places[s, e], k) for k, s, e in finds if (s, e) in places}))
    field.learn(examples)
    return field.weights


def find(df: DataFrame, weights: dict[str, np.ndarray], text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add the array of personal data found in each whole text."""
    shared = df.sparkSession.sparkContext.broadcast(weights)
    at = [c.lower() for c in df.columns].index(text.lower())
    places = [i for i, c in enumerate(df.columns) if c.lower() != name.lower()]
    item = T.StructType.fromDDL("kind string, start int, end int, base boolean")
    schema = T.StructType([*[df.schema.fields[i] for i in places], T.StructField(name, T.ArrayType(item))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def spans(field: SemiMarkovField, text: str | None) -> list[dict]:
        if not text:
            return []
        base = base_spans(text)
        found = [(*s, True) for s in base]
        taken = sorted((s, e) for _, s, e in base)
        starts = np.array([s for s, _ in taken])
        ends = np.maximum.accumulate([e for _, e in taken]) if taken else starts
        for m in _PASSAGE.finditer(text):
            for k, start, end in field.spans(m[0]):
                start, end = start + m.start(), end + m.start()
                before = np.searchsorted(starts, end)
                if not before or ends[before - 1] <= start:
                    found.append((k, start, end, False))
        return [dict(kind=KINDS[k], start=s, end=e, base=b) for k, s, e, b in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SemiMarkovField(shared.value)
        for batch in batches:
            found = pa.array([spans(field, t.as_py()) for t in batch.column(at)], kind)
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in places], found], names=schema.names)

    return df.mapInArrow(run, schema)
