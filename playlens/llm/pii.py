"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers in their standard formats are
always reported.  Beyond them, generators with high recall propose overlapping candidates, a
boosted-tree classifier scores each by its format and the words before it, and a threshold per
kind, calibrated for precision on held-out examples, selects the spans that are added.  The
classifier is trained on examples that ``example_texts`` makes up.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.boosting import BoostedTrees

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret", "ssn")
PRECISION = 0.99
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match can begin inside a run of digits, so the runs are tried once each.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HAS_ANY = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the card check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """From each ``@``, the name before it and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans in standard formats: by kind as in ``BASE_KINDS``, then by place."""
    if not _HAS_ANY.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


#: High-recall formats of further spans; candidates may overlap each other.  That of e-mail
#: addresses begins after the name, which is then read backwards.
GENERATORS = {
    "email": re.compile(r"(?: at |[ ]?[(\[]at[)\]][ ]?)[\w-]{1,63}(?:(?: dot |[ ]?[(\[]dot[)\]][ ]?|\.)[\w-]{2,63}){1,4}"),
    "card": re.compile(r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w-])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "secret": re.compile(r"(?<![\w/+=-])[\w/+=-]{20,}"),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
#: Words that point to personal data when they stand shortly before it.
CLUES = {
    "email": ("mail", "contact", "write"), "card": ("card", "visa", "payment"), "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"), "secret": ("token", "secret", "key", "password"), "ssn": ("ssn", "social", "security"),
}
_CONTEXT = 24
_DIGIT = re.compile("[0-9]")


def _written_emails(text: str) -> Iterator[Span]:
    """Addresses with a written ``at``."""
    if not (" at " in text or "at)" in text or "at]" in text):
        return
    done, found = 0, GENERATORS["email"].search(text)
    while found:
        start = found.start()
        while start > max(done, found.start() - 64) and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        if start < found.start():
            yield "email", start, found.end()
            done = found.end()
        found = GENERATORS["email"].search(text, max(done, found.start() + 1))


def candidates(text: str) -> list[Span]:
    found = list(_written_emails(text))
    if _DIGIT.search(text):
        found += [(kind, m.start(), m.end()) for kind, pattern in GENERATORS.items() if kind != "email"
                  for m in pattern.finditer(text) if _DIGIT.search(m[0])]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - _CONTEXT):start].lower()
    digits = _digits(value)
    groups = re.split(r"[ ./()-]+", value.strip("() "))
    return [
        *(float(kind == k) for k in GENERATORS), len(value), len(digits), len(digits) / len(value), len(groups),
        min(map(len, groups)), max(map(len, groups)), len(set(value)), float(luhn(digits)) if digits else 0.0,
        sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:])) / len(value),
        float(any(clue in before for clue in CLUES[kind])), float(any(c in before for clues in CLUES.values() for c in clues)),
        float(before.rstrip(" \"'").endswith(("=", ":"))), float("." in value), float("/" in value), float("(" in value or "[" in value),
    ]


def example_texts(n: int, seed: int) -> Iterator[tuple[str, Span | None]]:
    """Made-up sentences around a made-up value; with its span if the value is personal data."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    def word() -> str:
        return "".join(draw.choice("aeiourstnlmdk") for _ in range(draw.randint(2, 9)))

    def hexes(n: int) -> str:
        return "".join(draw.choice("0123456789abcdef") for _ in range(n))

    personal: dict[str, Callable[[], str]] = {
        "email": lambda: f"{word()}{draw.choice([' at ', ' (at) ', '[at]'])}{word()}{draw.choice([' dot ', ' (dot) ', '[dot]', '.'])}com",
        "card": lambda: " ".join(digits(4) for _ in range(4)) if draw.random() < 0.5 else digits(15),
        "phone": lambda: draw.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(2)} {digits(4)} {digits(4)}"]),
        "iban": lambda: f"{draw.choice(['DE', 'FR', 'ES'])}{digits(2)} " + " ".join(digits(4) for _ in range(4)) + f" {digits(2)}",
        "secret": lambda: hexes(draw.choice([32, 40, 64])) if draw.random() < 0.7 else f"sk-{hexes(28)}",
        "ssn": lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
    }
    harmless = (
        lambda: f"{draw.randint(1900, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", lambda: f"{digits(2)}.{digits(2)}.{digits(4)}",
        lambda: f"{draw.randint(1900, 1990)}-{draw.randint(1991, 2030)}", lambda: f"{digits(2)} {digits(3)} {digits(3)}", lambda: digits(draw.randint(13, 19)),
        lambda: f"{word()}-{word()}-{word()}-{word()}-{digits(2)}", lambda: f"{word()}/{word()}/{word()}/{word()}{digits(1)}",
        lambda: f"{word()} at {word()} dot {word()}", lambda: f"{word()} at {word()}.{draw.choice(['com', word().title()])}", lambda: f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
        lambda: f"{digits(3)}-{digits(2)}-{digits(4)}", lambda: f"{digits(3)} {digits(3)} {digits(4)}",
    )
    for _ in range(n):
        lead, tail = " ".join(word() for _ in range(5)), " ".join(word() for _ in range(3))
        if draw.random() < 0.5:
            kind = draw.choice(list(personal))
            lead += f" {draw.choice(CLUES[kind])}{draw.choice([': ', ' = ', ' ', ' is '])}"
            value = personal[kind]()
            yield f"{lead}{value} {tail}", (kind, len(lead), len(lead) + len(value))
        else:
            yield f"{lead} {draw.choice(harmless)()} {tail}", None


def examples(n: int, seed: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Features, truth and kind of every candidate in made-up texts."""
    rows, truth, kinds = [], [], []
    for text, true in example_texts(n, seed):
        for span in candidates(text):
            rows.append(features(text, span))
            truth.append(float(span == true))
            kinds.append(span[0])
    return np.array(rows), np.array(truth), kinds


@dataclass(frozen=True)
class SpanClassifier:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def added(self, text: str, base: list[Span]) -> list[Span]:
        """Accepted candidates that overlap no base span and no better candidate."""
        found = candidates(text)
        if not found:
            return []
        scores = self.trees.probability(np.array([features(text, span) for span in found]))
        chosen = []
        taken = bytearray(len(text))
        for _, start, end in base:
            taken[start:end] = b"\1" * (end - start)
        for score, (kind, start, end) in sorted(zip(scores.tolist(), found), key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds[kind] and 1 not in taken[start:end]:
                chosen.append((kind, start, end))
                taken[start:end] = b"\1" * (end - start)
        return chosen


def train(n: int = 3000, seed: int = 5) -> SpanClassifier:
    """Fit on ``n`` made-up texts and set each kind's threshold on as many others."""
    x, y, _ = examples(n, seed)
    trees = BoostedTrees().fit(x, y)
    x, y, kinds = examples(n, seed + 1)
    scores = trees.probability(x)
    thresholds = {}
    for kind in GENERATORS:
        own = np.array([k == kind for k in kinds])
        order = np.argsort(-scores[own])
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        thresholds[kind] = float(max(0.5, scores[own][order][good[-1]])) if len(good) else 2.0
    return SpanClassifier(trees, thresholds)


def all_spans(text: str | None, model: SpanClassifier) -> list[tuple[str, int, int, bool]]:
    """Every span as (kind, start, end, base): by kind as in ``KINDS``, then by place."""
    if not text:
        return []
    base = base_spans(text)
    spans = [(*s, True) for s in base] + [(*s, False) for s in model.added(text, base)]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_spans(docs: DataFrame, model: SpanClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``spans``: kind, start and end in code points, and whether the span
    has a standard format (``base``).

    Null and empty texts have no spans.  Rows are searched one by one, so repeated rows need no
    rule; an empty table gives an empty result.  Only the two named columns are looked at.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in all_spans(t, model)] for t in texts], dtype=object)

    return docs.select(F.col(id_col), spans(F.col(text_col)).alias("spans"))


def redact(text: str | None, model: SpanClassifier) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans by the first's."""
    out, at = [], 0
    for kind, start, end, _ in sorted(all_spans(text, model), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redacted(text: Column, model: SpanClassifier) -> Column:
    """The column ``text`` without personal data; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, model) for t in texts], dtype=object)

    return clean(text)
