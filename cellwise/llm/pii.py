"""Find personal data: e-mail and IP addresses, card and phone numbers.

Plain patterns with their checks give the certain spans. Loose patterns propose further ones, such
as numbers without a country code or addresses written in words, which may overlap. Boosted trees
judge each proposal by its format and the words around it. They are fitted to examples that are
made here from templates, and each kind's threshold is the lowest that keeps nearly all look-alikes
among examples kept out of the fit (versions, dates, prices, order numbers) from being taken.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from ipaddress import IPv6Address

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.boosting import Trees, fit_trees
from cellwise.llm.common import map_texts, read_documents

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]|::|\(at\)|\[at\]")

#: Loose patterns of each kind. All of them start at the edge of a word and read a bounded span.
LOOSE = {
    "email": re.compile(r"\b[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,63}){1,4}"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4,6}){2,3}(?![\w])"),
}
COLONS = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4})?:[0-9A-Fa-f:]{1,38}(?!\w)")
NUMBERS = re.compile(r"(?<![\w.])[0-9]+(?!\w)(?:[ ./()-]{1,3}[0-9]+(?!\w))*")
#: Words that speak for each kind, and words that stand before other numbers.
CUES = {
    "email": {"mail", "email", "contact", "write", "address", "reach"},
    "ip": {"ip", "host", "server", "client", "address", "login", "from"},
    "card": {"card", "visa", "credit", "debit", "payment", "paid", "expires"},
    "phone": {"phone", "call", "tel", "mobile", "fax", "cell", "number", "dial", "text"},
    "": {"order", "invoice", "version", "isbn", "page", "total", "date", "price", "build", "part", "serial", "ref"},
}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of the spans that pattern and check settle."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, 0))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def is_ipv6(text: str) -> bool:
    try:
        return bool(IPv6Address(text))
    except ValueError:
        return False


def proposed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Everything that may be personal data: besides the loose patterns, all forms of IPv6 addresses
    and all neighbouring groups of 7 to 15 digits."""
    for kind, pattern in LOOSE.items():
        yield from ((*m.span(), KINDS.index(kind)) for m in pattern.finditer(text))
    for m in COLONS.finditer(text):
        end = m.end() - (m[0][-1] == ":" and m[0][-2:] != "::")
        if is_ipv6(text[m.start():end]):
            yield m.start(), end, 1
    for m in NUMBERS.finditer(text):
        groups = [g.span() for g in re.compile("[0-9]+").finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for a, end in groups[i:i + 16]:  # each has a digit or more
                digits += end - a
                if digits > 15:
                    break
                if digits >= 7:
                    first = start - (text[start - 1:start] == "+")
                    yield first - (text[first - 1:first] == "(" and ")" in text[start:end]), end, 3


def features(text: str, start: int, end: int, kind: int) -> list[float]:
    """Format of a proposed span, and what stands around it."""
    span = text[start:end]
    digits = "".join(c for c in span if c in "0123456789")
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    before = re.findall(r"[a-z]+", text[max(0, start - 40):start].lower())[-4:]
    after = re.findall(r"[a-z]+", text[end:end + 25].lower())[:2]
    near = {*before, *after}
    edge = text[start - 1] if start else " "
    return [*(float(kind == i) for i in range(len(KINDS))), len(span), len(digits), len(groups),
            max(groups, default=0), min(groups, default=0), groups[0] if groups else 0,
            groups[-1] if groups else 0, len(set(digits)), float(12 <= len(digits) <= 19 and luhn(digits)),
            float("." in span), float("/" in span), float("(" in span), float("-" in span), float(":" in span),
            float(span[:2] in ("19", "20")), float("::" in span), float(span.lstrip("+(")[0] == "0"),
            float(bool(re.search(r"[0-9][ ./()-]{1,3}$", text[max(0, start - 4):start]))),
            float(bool(re.match(r"[ ./()-]{1,3}[0-9]", text[end:end + 4]))), sum(c.isalpha() for c in span) / len(span),
            len(near & CUES[KINDS[kind]]), len(near & CUES[""]), float(edge in "#$€£=/_"), float(edge in " \n(:\"'")]


def examples(count: int = 8000, seed: int = 5) -> list[tuple[str, int, int, int, int]]:
    """Spans proposed in made-up sentences: (text, start, end, kind, whether it is real).

    Parts of a real number are among them, and are not real."""
    random = np.random.default_rng(seed)
    pick = lambda words: words[random.integers(len(words))]
    number = lambda *sizes: [str(random.integers(10**(n - 1), 10**n)) for n in sizes]
    name = lambda: "".join(pick("abcdefghiklmnoprstuvw") for _ in range(random.integers(3, 9)))

    def card() -> str:
        body = "".join(number(15))
        return next(body + d for d in "0123456789" if luhn(body + d))

    def made(kind: str, real: bool) -> str:
        sep = pick([" ", "-", ".", "/"])
        if kind == "email":
            return (f"{name()} {pick(['(at)', '[at]', '@'])} {name()}{pick(['.', ' (dot) ', ' [dot] '])}{pick(['com', 'org', 'net'])}"
                    if real else f"{name()} @ {random.integers(1, 99)}.{random.integers(10, 99)}")
        if kind == "ip":
            groups = [f"{random.integers(1, 65536):x}" for _ in range(8)]
            if not real:
                word = lambda: "".join(pick("abcdef") for _ in range(random.integers(1, 5)))
                return pick([":".join(f"{random.integers(10, 60)}" for _ in range(8)), f"{word()}::{word()}", "::"])
            first = pick([["fe80"], ["2001", "db8"], ["fd00"], groups[:1], groups[:2]])
            left, right = random.integers(0, 3), random.integers(0, 4)
            return pick([":".join(groups), f"{':'.join([*first, *groups[2:2 + left]])}::{':'.join(groups[5:5 + right])}",
                         f"{':'.join(first)}::{random.integers(1, 100)}"])
        if kind == "card":
            digits = card() if real else "".join(number(16))
            return pick([".", "/", "_", " - "]).join(digits[i:i + 4] for i in range(0, 16, 4))
        if real:
            area, *rest = number(3, 3, 4)
            zero = "0" + number(pick([2, 3]))[0]
            return pick([f"({area}) {rest[0]}-{rest[1]}", f"{area}{sep}{rest[0]}{sep}{rest[1]}", area + "".join(rest),
                         sep.join(["0" + number(1)[0], *number(2, 2, 2, 2)]), zero + sep + number(pick([6, 7, 8]))[0],
                         zero + sep + sep.join(number(3, 4)), zero + number(pick([7, 8]))[0], f"({zero}) {number(7)[0]}",
                         sep.join(number(3, 4)), f"00{number(2)[0]}{sep}{area}{sep}{number(7)[0]}"])
        year = lambda: pick(["19", "20"]) + number(2)[0]
        day = lambda: f"{random.integers(1, 29):02}"
        return pick([sep.join(number(4, 3, 3)), sep.join(number(2, 4, 5)), sep.join([year(), *number(3, 4)]),
                     sep.join([year(), day(), day()]), sep.join([day(), day(), year()]), f"{year()}-{day()}-{day()} {number(4)[0]}",
                     f"{year()}{pick(['-', '/', ' - '])}{year()}", year() + day() + day(), number(pick([7, 8, 9, 10, 12, 13]))[0],
                     pick([".", " "]).join(number(pick([1, 2, 3]), 3, 3)), "-".join(number(3, 1, 5, 3, 1)),
                     sep.join(number(*[pick([1, 2]) for _ in range(random.integers(5, 9))]))])

    found = []
    for i in range(count):
        number_of_kind, real = i % len(KINDS), bool(random.integers(2))
        kind = KINDS[number_of_kind]
        cue = pick(sorted(CUES[kind if real else ""])) if random.random() < 0.6 else name()
        before = f"{name()} {name()} {cue}{pick([' ', ': ', ' is '])}"
        span = made(kind, real)
        after = f" {random.integers(1, 10)}" if random.random() < 0.1 else ""
        text, own = f"{before}{span}{after} {name()} {name()}", (len(before), len(before) + len(span))
        found += [(text, *p, int(real and p[:2] == own)) for p in proposed_spans(text) if p[2] == number_of_kind]
    return found


class Taken:
    """Spans that others must stay clear of, in order, so that only neighbours are looked at."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts, self.ends = [], []
        for start, end, _ in sorted(spans):  # certain spans of two kinds may overlap: those are joined
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def is_clear(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end)
        return not at or self.ends[at - 1] <= start

    def add(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


@dataclass
class Judge:
    trees: Trees
    thresholds: list[float]  # by kind

    def accepted(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Proposed spans that the trees take, the likeliest first, clear of each other and of ``taken``."""
        free = Taken(taken)
        proposed = [p for p in proposed_spans(text) if free.is_clear(*p[:2])]
        if not proposed:
            return []
        chances = self.trees.predict(np.array([features(text, *p) for p in proposed]))
        found: list[tuple[int, int, int]] = []
        for chance, p in sorted(zip(chances.tolist(), proposed, strict=True), key=lambda x: (-x[0], x[1])):
            if chance >= self.thresholds[p[2]] and free.is_clear(*p[:2]):
                free.add(*p[:2])
                found.append(p)
        return found


@lru_cache(maxsize=1)
def fitted_judge(most_false: float = 0.005) -> Judge:
    """Trees fitted to half of the examples, and thresholds that let pass at most the given
    share of the other half's look-alikes."""
    made = examples()
    rows, kinds, labels = (np.array(x) for x in (
        [features(*e[:4]) for e in made], [e[3] for e in made], [e[4] for e in made]))
    half = len(made) // 2
    trees = fit_trees(rows[:half], labels[:half].astype(float), trees=60)
    chances = trees.predict(rows[half:])
    return Judge(trees, [max(0.5, float(np.quantile(
        chances[(kinds[half:] == k) & (labels[half:] == 0)], 1 - most_false))) + 1e-6 for k in range(len(KINDS))])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with the spans found in it, by start and then kind.

    ``certain`` and ``spans`` are arrays of (start, end, kind), counted in code points with an
    exclusive end; ``spans`` also holds what the trees add. Whole texts are read; null and empty
    ones have no span. Other columns and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted_judge())

    def find(texts: list[str]) -> dict[str, list]:
        certain = [certain_spans(t) if TELLING.search(t) else [] for t in texts]
        spans = [sorted([*c, *shared.value.accepted(t, c)], key=lambda x: (x[0], x[2])) if TELLING.search(t) else []
                 for t, c in zip(texts, certain, strict=True)]
        as_rows = lambda found: [[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in f] for f in found]
        return {"certain": as_rows(certain), "spans": as_rows(spans)}

    span = "array<struct<start: int, end: int, kind: string>>"
    return map_texts(docs, f"certain {span}, spans {span}", find)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the number of certain spans of each kind, their digest, and all spans."""
    found = find_personal_data(read_documents(spark, base_dir, "doc_id", "text"))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(joined("certain").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
