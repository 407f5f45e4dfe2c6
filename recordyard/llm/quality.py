"""Quality scores from gradient-boosted trees over text statistics.

Trees are grown on histograms: each statistic is cut into a few dozen bins
once, and a split is chosen from sums per bin. The finished trees are laid out
in flat arrays, so that numpy moves all texts of a batch down all trees
together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from recordyard.llm.training import labelled_texts
from recordyard.llm.words import text_function, texts_of

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER, _DIGITS, _SPACE = bytes(range(65, 91)), bytes(range(48, 58)), b" \t\n\r\x0b\x0c"


def statistics(text: bytes) -> list[float]:
    """What the trees see of a text: sizes, kinds of characters and repetition."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, chars, counts = max(len(words), 1), max(len(text), 1), Counter(words)
    joined = b" ".join(words)
    signs = len(joined) - len(joined.translate(None, _PUNCTUATION))
    common = counts.most_common(1)[0][1] if counts else 0
    odd_ends = sum(joined.count(sign + b" ") for sign in (b"%", b"$", b"#", b"&", b"*", b"!", b"|"))
    return [
        np.log1p(len(text)), np.log1p(len(words)), (len(joined) + 1) / n,
        len(counts) / n, common / n, len(set(lines)) / max(len(lines), 1), np.log1p(len(text) / max(len(lines), 1)),
        signs / chars, odd_ends / n, joined.count(b".") / n, joined.count(b",") / n,
        (len(text) - len(text.translate(None, _UPPER))) / chars,
        (len(text) - len(text.translate(None, _DIGITS))) / chars,
        (len(text) - len(text.translate(None, _SPACE))) / chars,
        len(set(joined)) / 256, max(map(len, counts), default=0),
    ]


@dataclass
class BoostedTrees:
    """Nodes of all trees, one after another. A leaf is its own child."""
    base: float
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.limit[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit(rows: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 48, rate: float = 0.15,
        least: float = 2.0, shrink: float = 1.0) -> BoostedTrees:
    """Boosted trees for labels 0 and 1 by the logistic loss. Without rows, or
    with one label only, every text gets about the same score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if len(rows) else np.zeros(1)
            for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)], axis=1) if len(rows) else rows
    slots = binned + np.arange(width) * bins
    nodes: list[list[float]] = []  # feature, limit, left, right, value
    roots, odds = [], np.full(len(y), base)

    def grow(members: np.ndarray, slope: np.ndarray, bend: np.ndarray, level: int) -> int:
        here, g, h = len(nodes), slope[members].sum(), bend[members].sum()
        nodes.append([0, np.inf, here, here, -rate * g / (h + shrink)])
        if level < depth and h >= 2 * least:
            flat = slots[members].ravel()
            gs, hs = (np.bincount(flat, np.repeat(x[members], width), width * bins).reshape(width, bins).cumsum(axis=1)
                      for x in (slope, bend))
            gain = gs**2 / (hs + shrink) + (g - gs) ** 2 / (h - hs + shrink) - g**2 / (h + shrink)
            gain[(hs < least) | (h - hs < least)] = 0
            f, cut = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, cut] > 1e-6 and cut < len(cuts[f]):
                low = binned[members, f] <= cut
                nodes[here][:4] = [f, cuts[f][cut], grow(members[low], slope, bend, level + 1),
                                   grow(members[~low], slope, bend, level + 1)]
                return here
        odds[members] += nodes[here][4]
        return here

    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-odds))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0))
    flat = np.array(nodes, float).reshape(-1, 5)
    inner = flat[:, 2] != np.arange(len(flat))
    return BoostedTrees(base, np.array(roots, int), flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int),
                        flat[:, 3].astype(int), np.where(inner, 0, flat[:, 4]), depth)


def train(documents: DataFrame, labels: DataFrame, target: str = "quality", max_rows: int = 12_000) -> BoostedTrees:
    """A model from at most ``max_rows`` labelled texts, of which only the statistics reach the driver."""
    measured = text_function("array<double>", lambda: statistics)
    table = (labelled_texts(documents, labels, target, max_rows=max_rows)
             .select("y", measured("text").alias("row")).toArrow())
    rows = sorted(zip(table["row"].to_pylist(), table["y"].to_pylist(), strict=True))
    return fit(np.array([r for r, _ in rows], float).reshape(-1, len(statistics(b""))), np.array([y for _, y in rows]))


def quality(text: Column, model: BoostedTrees) -> Column:
    """Probability (0 to 1) that a text is of good quality. A null text counts as an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([statistics(t) for t in texts_of(batch)], float).reshape(len(batch), -1)
            yield pa.array(shared.value.probability(rows) if len(batch) else [], pa.float64())

    return score.asNondeterministic()(text)
