"""Operators that compare rows with each other, against brute force."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from recordyard.llm.pivot_index import _APART, _BLOCK, _spread, pivots_wanted, similar_vectors
from recordyard.llm.shingle_join import near_duplicates
from recordyard.llm.url_filter import filter_urls
from recordyard.operators.components import connected_components


def components(nodes, links):
    """The smallest node that each one is linked with."""
    low = {n: n for n in nodes}
    while True:
        new = dict(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({n for link in links for n in link}, links)
    want.pop(200)  # linked with itself only
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_near_duplicates_equal_brute_force(spark):
    random.seed(5)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for _ in range(12):  # groups of copies with a few words changed, and a passage that all share
        base = [f"w{random.randint(0, 5000)}" for _ in range(random.randint(3, 90))] + passage
        for _ in range(random.randint(1, 8)):
            copy = [w if random.random() > 0.02 else f"x{random.randint(0, 99999)}" for w in base]
            texts.append(" ".join(copy))
    base = [f"w{random.randint(0, 5000)}" for _ in range(100)]
    for n in range(60):  # one group around the limit: two of them link if they have about two changed words in all
        changed = set(random.sample(range(100), n % 4))
        texts.append(" ".join(f"y{n}" if k in changed else w for k, w in enumerate(base)))
    texts += [texts[0].upper(), texts[3], "one", "ONE ", "one two", "", None, "  \n ", "word " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("clash"))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    low = components(range(len(texts)), links)
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_one_row_of_each_group_of_near_copies_stays(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, first), (5, first + " x"), (5, first), (3, first + " y"), (3, first + " y"), (None, first),
            (None, second), (None, second + " x"), (None, second), (5, third), (7, ""), (7, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    groups = sorted((text[:2], key or 0) for key, text in kept if text)
    assert groups == [("a0", 3), ("b0", 0), ("c0", 5)]
    assert len(kept) == 6  # with the three that have no words
    unique = docs.filter("doc_id = 3").limit(1).union(docs.filter("text = ''").limit(1))
    assert corpus_pipeline.drop_near_copies(spark, unique, "").count() == 2


def test_similar_vectors_reach_the_recall_and_never_link_wrongly(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(scale=0.07, size=16)).tolist(), i % 2) for i in range(600)]
    odd = [(600, None, 0), (601, [0.0] * 16, 0), (602, [None] * 16, 0), (603, [float("nan")] * 16, 0), (604, rows[0][1], None),
           (605, [1.0, 2.0], 0), (606, [2.0, 4.0], 0), (607, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2) & ~np.eye(600, dtype=bool)
    got = {r["vec_id"]: r for r in similar_vectors(vectors).collect()}
    found = np.array([got[i]["n_links"] for i in range(600)])
    assert len(got) == 608 and (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum() > 0
    assert [got[i]["n_links"] for i in range(600, 608)] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert got[606]["component_id"] == 605 and not got[606]["kept"]


def test_links_within_a_large_noisy_group_are_found(spark):
    rng = np.random.default_rng(8)
    units = rng.normal(size=(4500, 64))
    units[::3] = units[0] + rng.normal(scale=0.12, size=(1500, 64))  # a third of all rows
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(units)],
                                    "vec_id long, embedding array<double>, label int")
    links = (units @ units.T >= 0.98).sum() - len(units)
    assert 0.9 * links <= similar_vectors(vectors).agg(F.sum("n_links")).first()[0] <= links
    assert links > 1_000_000


def test_pivots_stay_apart_and_lists_stay_short():
    rng = np.random.default_rng(5)
    units = rng.normal(size=(1500, 6))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    kept = _spread(units)
    assert (np.triu(kept @ kept.T, 1) < _APART).all()
    assert ((units @ kept.T).max(axis=1) >= _APART).all()  # each one left out lies close to a pivot
    for vectors in (100_000, 1_000_000):
        assert 6 * vectors / pivots_wanted(vectors, vectors, 6) <= _BLOCK / 2 + 1


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    entries = [("ads", "Bad.example.com.", day(5), True), ("ads", "bad.example.com", day(10), False),
               ("ads", "bad.example.com", day(5), True), ("ads", "bad.example.com", day(20), True),
               ("spam", "example.com", day(12), True), (None, None, None, None)]
    captures = [(1, "https://user@a.BAD.example.com:80/x", day(7)), (2, "http://bad.example.com/", day(10)),
                (3, "http://bad.example.com", day(25)), (4, "http://notbad.example.org/", day(7)), (5, None, day(7)),
                (6, "no url", day(7)), (7, "http://bad.example.com", None), (8, "http://bad.example.com", day(4))]
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    pages = pages.withColumns({name: F.lit("clash") for name in ("host", "known", "_host", "_known", "fetched", "filtered")})
    got = filter_urls(pages, spark.createDataFrame(entries, "list string, domain string, at timestamp, listed boolean"))
    assert set(got.columns) == set(pages.columns) and got.filter("host != 'clash' or _known != 'clash'").isEmpty()
    lists = {r["page_id"]: [e["list"] for e in r["filtered"]["entries"]] for r in got.collect()}
    assert lists == {1: ["ads"], 2: [], 3: ["ads", "spam"], 4: [], 5: [], 6: [], 7: [], 8: []}
