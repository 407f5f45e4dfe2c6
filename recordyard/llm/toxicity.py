"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words. The factorization machine also learns a
short vector per term, whose products score pairs of terms: an insult beside
the mention of a group counts differently from either alone. The pairs of a
text are divided by its number of terms, or those of long texts would drown
everything else.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.llm.training import labelled_texts
from recordyard.llm.words import plain_words, text_function


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes of the terms that have weights
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row per term

    def score(self, places: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        """Log-odds of ``count`` texts; text ``owner[i]`` holds term ``places[i]``."""
        linear = np.bincount(owner, self.weights[places], count)
        pairs = np.zeros(count)
        for f in self.factors.T:
            own = f[places]
            pairs += np.bincount(owner, own, count) ** 2 - np.bincount(owner, own**2, count)
        return self.bias + linear + pairs / 2 / np.maximum(np.bincount(owner, minlength=count), 1)


def text_terms(text: bytes) -> list[int]:
    """63-bit hashes of a text's distinct words and of the beginnings of longer
    ones, which inflected and compound forms share."""
    words = set(plain_words(text))
    stems = {word[:size] + b"-" for word in words for size in (4, 5) if len(word) > size}
    return [xxhash.xxh3_64_intdigest(term) >> 1 for term in words | stems]


def fit(y: np.ndarray, terms: np.ndarray, owner: np.ndarray, size: int = 4, least: int = 4, most_terms: int = 20_000,
        epochs: int = 30, rate: float = 0.2, decay: float = 1e-6, seed: int = 5) -> FactorizationMachine:
    """Fit by AdaGrad. Text ``owner[i]`` (in ascending order) holds the term hash
    ``terms[i]`` and has the label ``y[owner[i]]``. Every term in at least ``least``
    texts gets factors, since it may matter only beside another one. At most
    ``most_terms`` also get a weight of their own, and none that is spread over
    both labels as chance would have it, so that long neutral texts aren't moved
    by many small errors. Without rows, or with one label only, every text gets
    the same score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    known, place, seen = np.unique(terms, return_inverse=True, return_counts=True)
    with_label = np.bincount(place, y[owner], len(known)) if len(known) else seen
    surprise = np.abs(with_label - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    kept = np.flatnonzero((seen >= least) & (0 < y.sum() < len(y)))
    telling = np.flatnonzero(surprise[kept] > 4)
    telling = telling[np.argsort(-surprise[kept][telling], kind="stable")[:most_terms]]
    weighted = np.zeros(len(kept))
    weighted[telling] = 1
    number = np.full(len(known), -1)
    number[kept] = np.arange(len(kept))
    used = number[place] >= 0
    place, owner = number[place][used], owner[used]

    random = np.random.default_rng(seed)
    model = FactorizationMachine(known[kept], bias, np.zeros(len(kept)), random.normal(0, 0.01, (len(kept), size)))
    if not len(kept):
        return model
    past_w, past_v = np.full(len(kept), 1e-6), np.full((len(kept), size), 1e-6)
    starts = np.searchsorted(owner, np.arange(len(y) + 1))
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(y)), -(-len(y) // 512)):
            at = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in batch])
            p, o = place[at], np.repeat(np.arange(len(batch)), starts[batch + 1] - starts[batch])
            error = (1 / (1 + np.exp(-model.score(p, o, len(batch)))) - y[batch]) / len(batch)
            step = weighted * np.bincount(p, error[o], len(kept)) + decay * model.weights
            past_w += step**2
            model.weights -= rate * step / np.sqrt(past_w)
            model.bias -= rate * error.sum()
            pull = (error / np.maximum(np.bincount(o, minlength=len(batch)), 1))[o]
            for k in range(size):
                f = model.factors[:, k]
                total = np.bincount(o, f[p], len(batch))
                step = np.bincount(p, pull * (total[o] - f[p]), len(kept)) + decay * f
                past_v[:, k] += step**2
                model.factors[:, k] -= rate * step / np.sqrt(past_v[:, k])
    return model


def train(documents: DataFrame, labels: DataFrame, target: str = "toxic", max_rows: int = 12_000) -> FactorizationMachine:
    """A model from at most ``max_rows`` labelled texts, of which only term hashes reach the driver."""
    terms = text_function("array<long>", lambda: text_terms)
    table = (labelled_texts(documents, labels, target, max_rows=max_rows).orderBy(F.xxhash64("text"))
             .select("y", terms("text").alias("terms")).toArrow().combine_chunks())
    counts = pc.list_value_length(table["terms"]).to_numpy()
    return fit(table["y"].to_numpy(), pc.list_flatten(table["terms"]).to_numpy(), np.repeat(np.arange(len(counts)), counts))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Probability (0 to 1) that a text is toxic. Null and empty texts, and
    texts without known terms, get the model's base rate."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def prepare() -> Callable[[bytes], float]:
        fitted = shared.value
        number = {term: i for i, term in enumerate(fitted.terms.tolist())}

        def score(data: bytes) -> float:
            places = np.array([number[t] for t in text_terms(data) if t in number], int)
            odds = fitted.score(places, np.zeros(len(places), int), 1)[0]
            return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return score

    return text_function("double", prepare)(text)
