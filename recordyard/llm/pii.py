"""Personal data in whole texts, found by rules and a semi-Markov random field.

Rules find e-mail addresses, IP addresses, card and phone numbers. The field
finds spans that the rules miss, such as access tokens or a number in an
unusual form: every span of bounded length that could be an entity is scored
as a whole (how many digits, which separators, what stands before it), and
dynamic programming picks the best set of spans and their kinds together. It
learns from the rules' own matches. A text without digits and ``@`` holds no
candidates and costs one search.

An unbroken run of letters and digits is one unit: it is a candidate at any
length, and no candidate ends inside it. Candidates made of several units have
up to 64 characters, and numbers among them up to 19 digits or little more; the
rules have no such bounds. Texts of any length are
searched whole, with candidates scored in blocks.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from recordyard.llm.training import hashed_sample
from recordyard.llm.words import text_function

KINDS = ("email", "ip", "card", "phone", "secret")  # also the order of spans that start together
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats take no memory for a match of millions of characters.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?:token|secret|password|key)[\"']?\s?[=:]\s?[\"']?([A-Za-z0-9]{16,}+)"
                     r"|(?<![A-Za-z0-9])(AKIA[A-Z0-9]{16})(?![A-Za-z0-9])")
_SEED = re.compile(r"[0-9@]+")
_ATOM = re.compile(r"[A-Za-z0-9]+|.", re.DOTALL)
_RUN = re.compile(r"[A-Za-z0-9]*")
_REACH = 64  # characters of context around a digit or @, and the longest candidate of several parts
_MOST_DIGITS = 19  # of a number in several parts
_BLOCK = 4096  # candidates scored at a time
_N_FEATURES = 18

Span = tuple[int, int, int]  # start, stop, place in KINDS


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """The rules' matches, leftmost and without overlap within a kind."""
    found, done, before = [], 0, 0
    at = text.find("@")
    while at >= 0:
        start = before + len(text[before:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), 0))
            done = domain.end()
        before = max(at + 1, done)
        at = text.find("@", before)
    if not re.search("[0-9]", text):
        return found
    found += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for kind, rule, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in rule.finditer(text):
            digits = _digits(m.group())
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _plain(char: str) -> bool:
    return char.isalnum() and char.isascii()


def regions(text: str) -> list[tuple[int, str]]:
    """Stretches of text around digits and ``@``, with their start. They don't
    begin or end within a run of letters and digits."""
    out: list[list[int]] = []
    for seed in _SEED.finditer(text):
        start, stop = max(0, seed.start() - _REACH), seed.end() + _REACH
        if out and start <= out[-1][1]:
            out[-1][1] = max(stop, out[-1][1])
            continue
        if out:
            out[-1][1] = _RUN.match(text, out[-1][1]).end()
        least = out[-1][1] if out else 0
        while start > least and _plain(text[start - 1]) and _plain(text[start]):
            start -= 1
        if out and start <= least:
            out[-1][1] = max(stop, least)
        else:
            out.append([start, stop])
    if out and out[-1][1] < len(text):
        out[-1][1] = _RUN.match(text, out[-1][1]).end()
    return [(start, text[start:stop]) for start, stop in out]


def _borders(text: str) -> array:
    return array("q", (*(m.start() for m in _ATOM.finditer(text)), len(text)))


def _candidates(text: str, borders: array) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """Blocks of spans between borders that may be entities, with their
    features, in ascending order of their first border."""
    spans, rows = [], []
    for i in range(len(borders) - 1):
        start = borders[i]
        if not (_plain(text[start]) or text[start] == "+"):
            continue
        letters = digits = ats = 0
        for j in range(i + 1, len(borders)):
            if j > i + 1 and (borders[j] - start > _REACH or digits > _MOST_DIGITS and not letters):
                break
            atom = text[borders[j - 1]:borders[j]]
            if not atom.isascii() or not (atom.isalnum() or atom in "@._%+-() ") or atom == " " and (letters or ats):
                break
            numbers = sum(map(atom.count, "0123456789"))
            letters += numbers < len(atom) and atom.isalnum()
            ats += atom == "@"
            digits += numbers
            length = borders[j] - start
            if atom.isalnum() and (ats == 1 or digits >= 7 and not letters or length >= 16 and digits and letters
                                   or not letters and text.count(".", start, borders[j]) == 3):
                spans.append((i, j))
                rows.append(_features(text, start, borders[j]))
        if len(spans) >= _BLOCK:
            yield spans, np.array(rows, float)
            spans, rows = [], []
    if spans:
        yield spans, np.array(rows, float)


def _features(text: str, start: int, stop: int) -> list[bool]:
    span, before, after = text[start:stop], text[max(0, start - 12):start], text[stop:stop + 2]
    digits = _digits(span)
    numeric = not re.search("[A-Za-z@]", span)
    _, at, domain = span.partition("@")
    parts = span.split(".")
    return [
        True, bool(at), bool(at) and "." in domain, span[0] == "+", numeric,
        numeric and 9 <= len(digits) <= 15, numeric and 12 <= len(digits) <= 19, numeric and _luhn(digits),
        len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        not numeric and not at, not numeric and not at and len(span) >= 20, not at and span.isalnum() and not numeric,
        bool(re.search(r"[=:]\s?[\"']?$", before)), "(" in span or " " in span,
        before[-1:].isalnum() or before[-1:] in ("+", ".", "@", "-") and bool(before),
        after[:1].isalnum() or after[:1] == "@" or after[:1] in ("-", ".") and after[1:2].isalnum(),
        after[:1] == " " and after[1:2].isdigit() and numeric, len(digits) > 19,
    ]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(sum(np.exp(v - top) for v in values)))


def learn(texts: list[str], epochs: int = 12, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights (a row per kind) that make the rules' spans likely in ``texts``."""
    cases = []
    for text in texts:
        borders = _borders(text)
        blocks = list(_candidates(text, borders))
        spans = [span for block, _ in blocks for span in block]
        place = {border: i for i, border in enumerate(borders)}
        secrets = [(*m.span(m.lastindex), 4) for m in _SECRET.finditer(text)]
        gold, done = {}, 0
        for start, stop, kind in sorted(rule_spans(text) + secrets):
            if start >= done and (at := (place.get(start), place.get(stop))) in spans:
                gold[spans.index(at)], done = kind, stop
        if spans:
            cases.append((len(borders), spans, np.concatenate([rows for _, rows in blocks]), gold))
    weights = np.zeros((len(KINDS), _N_FEATURES))
    weights[:, 0] = -2.0  # without evidence a span is no entity
    past = np.full(weights.shape, 1e-6)
    for _ in range(epochs):
        for size, spans, rows, gold in cases:
            scores = rows @ weights.T
            whole = np.logaddexp.reduce(scores, axis=1)
            ahead, back = [0.0] * size, [0.0] * size
            ending: dict[int, list[int]] = {}
            for n, (_, j) in enumerate(spans):
                ending.setdefault(j, []).append(n)
            for j in range(1, size):
                ahead[j] = _log_sum([ahead[j - 1], *(ahead[spans[n][0]] + whole[n] for n in ending.get(j, ()))])
            starting: dict[int, list[int]] = {}
            for n, (i, _) in enumerate(spans):
                starting.setdefault(i, []).append(n)
            for i in range(size - 2, -1, -1):
                back[i] = _log_sum([back[i + 1], *(back[spans[n][1]] + whole[n] for n in starting.get(i, ()))])
            chance = np.exp(scores + np.array([ahead[i] + back[j] for i, j in spans])[:, None] - ahead[-1])
            for n, kind in gold.items():
                chance[n, kind] -= 1
            step = chance.T @ rows + decay * weights
            past += step**2
            weights -= rate * step / np.sqrt(past)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best set of spans that don't overlap, by the field's scores."""
    out = []
    for offset, part in regions(text):
        borders = _borders(part)
        total = array("d", bytes(8 * len(borders)))  # the best score up to each border
        chosen: dict[int, tuple[int, int]] = {}  # the span that ends at a border and gives its score
        at = 0
        for spans, rows in _candidates(part, borders):
            scores = rows @ weights.T
            for (i, j), kind, best in zip(spans, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
                while at < i:  # nothing that ends by here can follow
                    at += 1
                    if total[at - 1] >= total[at]:
                        total[at] = total[at - 1]
                        chosen.pop(at, None)
                if total[i] + best > max(total[j], 0.0):
                    total[j], chosen[j] = total[i] + best, (i, kind)
        while at < len(borders) - 1:
            at += 1
            if total[at - 1] >= total[at]:
                total[at] = total[at - 1]
                chosen.pop(at, None)
        while at:
            if at in chosen:
                i, kind = chosen[at]
                out.append((offset + borders[i], offset + borders[at], kind))
                at = i
            else:
                at -= 1
    return sorted(out)


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and these with the field's spans that touch none of them."""
    base = rule_spans(text)
    taken = sorted(base)
    more, n, reach = [], 0, 0
    for start, stop, kind in field_spans(text, weights):
        while n < len(taken) and taken[n][0] < stop:
            reach = max(reach, taken[n][1])
            n += 1
        if start >= reach:
            more.append((start, stop, kind))
    return base, sorted(base + more, key=lambda s: (s[0], s[2]))


def examples(text: str, count: int, length: int) -> list[str]:
    """At most ``count`` stretches around digits and ``@``, chosen by their hash
    from the whole text. Those over ``length`` characters are cut where a line
    ends, or else between words."""
    piece = re.compile(rf"(?s:.{{1,{length}}}(?:(?<=\n)|\Z)|.{{1,{length}}}(?!\S)|.{{1,{length}}})")
    pieces = {p for _, part in regions(text) for p in piece.findall(part) if _SEED.search(p)}
    return sorted(pieces, key=lambda p: (xxhash.xxh3_64_intdigest(p.encode()), p))[:count]


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = 20_000,
          max_regions: int = 1_500, per_text: int = 4, length: int = 400) -> np.ndarray:
    """Weights learnt from at most ``max_regions`` stretches around digits in at
    most ``max_rows`` documents. A document gives up to ``per_text`` stretches of
    up to ``length`` characters, from anywhere in its text."""
    cut = text_function("array<string>", lambda: lambda t: examples(t.decode(), per_text, length))
    rows = hashed_sample(documents.select(key, text), key, max_rows).select(cut(text).alias("parts")).toArrow()
    found = sorted({part for parts in rows["parts"].to_pylist() for part in parts or []})
    return learn(found[::-(-len(found) // max_regions) or 1])


_FOUND = "array<struct<start: int, stop: int, kind: string>>"


def personal_data(text: Column, weights: np.ndarray) -> Column:
    """Spans of personal data as a struct of two arrays: ``base`` by the rules
    alone, and ``spans`` with the field's added. Places count code points,
    end exclusive. Null and empty texts have none."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def named(spans: list[Span]) -> list[tuple[int, int, str]]:
        return [(start, stop, KINDS[kind]) for start, stop, kind in spans]

    def prepare() -> Callable[[bytes], tuple]:
        return lambda data: tuple(map(named, all_spans(data.decode(), shared.value)))

    return text_function(f"base {_FOUND}, spans {_FOUND}", prepare)(text)


def masked(text: Column, weights: np.ndarray) -> Column:
    """The text with each span of personal data replaced by its kind, such as
    ``<EMAIL>``. Spans that overlap become one. A null text gives an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def pieces(data: str) -> Iterator[str]:
        done = 0
        for start, stop, kind in all_spans(data, shared.value)[1]:
            if start >= done:
                yield data[done:start]
                yield f"<{KINDS[kind].upper()}>"
            done = max(done, stop)
        yield data[done:]

    return text_function("string", lambda: lambda data: "".join(pieces(data.decode())))(text)
