"""Personal data in texts: exact patterns, extended by a semi-Markov conditional random field.

Patterns find e-mail addresses, IPv4 addresses, payment cards and international
phone numbers. Around digits and ``@`` signs the text is also cut into atoms
(runs of digits, runs of letters, single other characters), and the random field
scores whole candidate spans of up to ``MAX_ATOMS`` atoms by features of the span
as a whole. Dynamic programming over spans of bounded length then chooses
boundaries and kinds jointly. Its spans are added where no pattern matched.

The field is fitted on stretches of the corpus that the patterns label, and on
the same phone numbers as they are written inside their country, which the
patterns alone would miss.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from math import exp, log
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oleaje.llm.columns import arrow_column, as_text

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

MAX_ATOMS = 20
REMEMBERED = 200_000
SAMPLE_TEXTS = 400
SAMPLE_MAX_BYTES = 20_000
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^A-Za-z0-9]")
TRIGGER = re.compile(r"\(?[0-9@][^\s]*(?: \(?[0-9][^\s]*)*")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 10 <= len(NOT_DIGIT.sub("", text)) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` that the patterns find, in order; kinds count from 0 as in ``KINDS``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # from each @ outwards, so that long words cost no more than short ones
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern, valid in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @ signs, with the rest of the word to their left."""
    out = []
    for m in TRIGGER.finditer(text):
        low = max(out[-1][1] if out else 0, m.start() - 64)
        word = text[low:m.start()]
        out.append((m.start() - len(word) + max(word.rfind(c) for c in " \n\t") + 1, m.end()))
    return out


@lru_cache(1 << 16)
def features(outline: str, digits: int, edges: str, holds: tuple[bool, ...], octets: bool | None, check: bool | None) -> tuple[str, ...]:
    """What the field knows of a span: its outline, its size, its edges, what it holds and the checks it passes."""
    out = ["any", f"outline {outline}", f"digits {digits}", f"edges {edges}", f"kind of text {holds}"]
    if octets is not None:
        out.append(f"octets {octets}")
    if check is not None:
        out.append(f"check digit {check}")
    return tuple(out)


def _side(c: str) -> str:
    return "9" if c.isdigit() else "a" if c.isalpha() else " " if c.isspace() else "."


def candidate_spans(text: str, outlines: frozenset[str] | None = None) -> tuple[list[int], list[list[tuple[int, tuple]]]]:
    """Atom boundaries, and for each atom the spans that end after it: their first atom and the arguments of :func:`features`.

    An atom is one character of the outline (``9``, ``a`` or itself), so a span is
    described by slices and running sums, without reading its text again. With
    ``outlines``, all others count as one: they have no weight.
    """
    atoms = ATOM.findall(text)
    cuts, digits = [0, *accumulate(map(len, atoms))], [0, *accumulate(len(a) if "0" <= a[0] <= "9" else 0 for a in atoms)]
    outline = "".join("9" if "0" <= a[0] <= "9" else "a" if a[0].isascii() and a[0].isalpha() else a for a in atoms)
    sides = " " + "".join(_side(a[0]) for a in atoms) + " "
    ending = []
    for j in range(1, len(cuts)):
        spans = []
        for i in range(max(0, j - MAX_ATOMS), j if sides[j] != " " else 0):
            if cuts[j] - cuts[i] >= 7 and sides[i + 1] != " ":
                shape, n = outline[i:j], digits[j] - digits[i]
                start = shape[:16]
                spans.append((i, (start if outlines is None or start in outlines else "", n if n < 20 else 20, sides[i] + sides[i + 1] + sides[j] + sides[j + 1],
                                  ("@" in shape, shape[0] == "+", " " in shape, "a" in sides[i + 1:j + 1]),
                                  is_ip(text[cuts[i]:cuts[j]]) if shape == "9.9.9.9" else None,
                                  luhn(NOT_DIGIT.sub("", text[cuts[i]:cuts[j]])) if 14 <= n <= 19 else None)))
        ending.append(spans)
    return cuts, ending


class SpanField:
    """A semi-Markov conditional random field; atoms outside every span score 0."""

    def __init__(self):
        self.weights: dict[tuple[int, str], float] = {}
        self.outlines: frozenset[str] = frozenset()
        self.known: dict[tuple, tuple[float, int]] = {}

    def _scored(self, described: tuple) -> tuple[float, int]:
        """The best kind's score for a span so described, and that kind."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        get, f = self.weights.get, features(*described)
        score, kind = max((sum(get((kind, x), 0.0) for x in f), -kind) for kind in range(len(KINDS)))
        self.known[described] = score, -kind
        return score, -kind

    def best(self, text: str) -> list[tuple[int, int, int]]:
        """The highest-scoring choice of spans ``(start, kind, end)``."""
        top, back = [0.0], [None]
        cuts, ending = candidate_spans(text, self.outlines)
        for spans in ending:
            score, choice = top[-1], None
            for i, described in spans:
                s, kind = self.known.get(described) or self._scored(described)
                if top[i] + s > score:
                    score, choice = top[i] + s, (i, kind)
            top.append(score)
            back.append(choice)
        out, j = [], len(top) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                out.append((cuts[i], kind, cuts[j]))
                j = i
            else:
                j -= 1
        return out[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], epochs: int = 12, rate: float = 0.3) -> "SpanField":
        """Gradient ascent on the log likelihood of the labelled spans, summed over all ways to cut each text."""
        shuffle = Random(5)
        for epoch in range(epochs):
            for text, truth in shuffle.sample(examples, len(examples)):
                cuts, ending = candidate_spans(text)
                n, truth, get = len(ending), set(truth), self.weights.get
                table = [(j, [(i, kind, sum(get((kind, x), 0.0) for x in f), f) for i, described in spans for f in [features(*described)] for kind in range(len(KINDS))])
                         for j, spans in enumerate(ending, 1)]
                ahead = [0.0] * (n + 1)
                for j, spans in table:
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i, _, s, _ in spans)])
                behind = [float("-inf")] * n + [0.0]
                for j, spans in reversed(table):
                    behind[j - 1] = _log_sum([behind[j - 1], behind[j]])
                    for i, _, s, _ in spans:
                        behind[i] = _log_sum([behind[i], behind[j] + s])
                for j, spans in table:
                    for i, kind, s, f in spans:
                        step = ((cuts[i], kind, cuts[j]) in truth) - exp(min(0.0, ahead[i] + s + behind[j] - ahead[n]))
                        if abs(step) > 1e-3:
                            for x in f:
                                self.weights[kind, x] = self.weights.get((kind, x), 0.0) + rate * step / (1 + epoch / 2)
        self.outlines = frozenset(x.removeprefix("outline ") for _, x in self.weights if x.startswith("outline "))
        self.known.clear()
        return self


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == float("-inf") else top + log(sum(exp(v - top) for v in values))


def train_spans(docs: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS, id: str = "doc_id") -> SpanField:
    """Fit the field on at most ``texts`` documents that hold digits, labelled by the patterns.

    The documents are chosen by a hash of id and text, so they come from the whole table.
    Stretches with the same outline teach much the same, so a few of each are used.
    Without such documents the field adds no spans.
    """
    fit = (docs.filter(F.col(text).rlike(r"[0-9]{2}|@") & (F.octet_length(text) <= SAMPLE_MAX_BYTES))
           .select(F.xxhash64(id, text).alias("h"), F.col(text).alias("t")))
    chosen = [r.h for r in fit.select("h").distinct().orderBy("h").limit(texts).collect()]
    rows = fit.filter(F.col("h").isin(chosen)).distinct().collect()
    return SpanField().fit(labelled_stretches(sorted(r.t for r in rows)))


def labelled_stretches(texts: list[str], per_outline: int = 12, most: int = 400) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Training examples: stretches with the patterns' spans, and their phone numbers as written inside the country."""
    examples, seen = [], Counter()
    for part in (t[a:min(b, a + 200)] for t in texts for a, b in stretches(t)):
        truth = pattern_spans(part)
        outline = re.sub(r"[0-9]", "9", re.sub(r"[A-Za-z]+", "a", part))
        seen[outline] += 1
        if seen[outline] > per_outline or any(x[2] > y[0] for x, y in zip(truth, truth[1:])):
            continue
        examples.append((part, truth))
        for start, kind, end in truth:
            home = re.sub(r"^\+[0-9]+ (?=\()", "", part[start:end])
            if kind == 3 and home != part[start:end]:
                examples.append((part[:start] + home + part[end:], [(start, 3, start + len(home))]))
    return examples[:most]


def all_spans(text: str, field: SpanField) -> list[tuple[int, int, int, bool]]:
    """Spans ``(start, kind, end, pattern)`` of a text: those of the patterns, and those that the field adds beside them."""
    base = pattern_spans(text)
    found, near, k = [(*s, True) for s in base], [], 0
    for a, b in stretches(text):
        for s, kind, e in field.best(text[a:b]):
            while k < len(base) and base[k][0] < a + e:
                near.append(base[k])
                k += 1
            near = [x for x in near if x[2] > a + s]
            if not near:
                found.append((a + s, kind, a + e, False))
    return sorted(found)


def find_personal_data(text: Column | str, field: SpanField) -> Column:
    """All spans of a text as an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``pattern``.

    Sorted by start, then kind. ``pattern`` tells the spans that the patterns
    found from those that the field added; added ones never overlap these.
    Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))

    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "pattern": p} for s, k, e, p in all_spans(t, field)]
                         for t in as_text(texts)], kind)

    return arrow_column(found, "array<struct<kind: string, start: long, end: long, pattern: boolean>>")(text)


def redacted(text: Column | str, field: SpanField) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets; null stays null."""
    def replace(value: str) -> str:
        out, at = [], 0
        for start, kind, end, _ in all_spans(value, field):
            if start >= at:
                out += [value[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join(out) + value[at:]

    return arrow_column(lambda texts: pa.array([t and replace(t) for t in texts.to_pylist()], pa.string()), "string")(text)


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in every document; all rows and the other columns stay as they are."""
    return docs.withColumn(text, redacted(text, train_spans(docs, text)))
