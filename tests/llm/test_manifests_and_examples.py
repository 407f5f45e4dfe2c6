"""Manifests, packed sequences and fill-in-the-middle examples, against plain Python."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordyard.llm import bpe, fill_in_middle, merkle, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# -- manifest ----------------------------------------------------------------

def climb(nodes):
    """The root over some digests, and each one's runs on the way up, with its place there."""
    paths, level, owners = [[] for _ in nodes], list(nodes), [[i] for i in range(len(nodes))]
    while len(level) > 1:
        runs = [(level[k:k + 16], owners[k:k + 16]) for k in range(0, len(level), 16)]
        for run, below in runs:
            for slot, leaves in enumerate(below):
                for leaf in leaves:
                    paths[leaf].append((run, slot))
        level, owners = [digest(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return level[0], paths


def test_manifest_equals_a_tree_built_in_memory(spark):
    random.seed(1)
    sizes = {None: 3, "a": 700, "é": 17, "b": 1, "": 16}
    sizes |= {f"s{n}": 2 for n in range(30)}  # so that the sources need two levels
    rows = [(random.randint(0, 400) if random.random() < 0.99 else None, source, random.choice(["x", None, "é"]))
            for source, n in sizes.items() for _ in range(n)]
    random.shuffle(rows)
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, text string")
    leaves = (docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
              .withColumn("digest", F.lit("clash")).withColumn("tree", F.lit(1)).withColumn("place", F.lit(None)))
    got = merkle.with_proofs(leaves, "leaf", "source", "doc_id")
    assert got.columns == [*leaves.columns, "proof"]

    def leaf(key, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))

    trees = {}
    for key, source, text in rows + rows[:5]:
        trees.setdefault(source, []).append((-1 if key is None else key, leaf(key, text)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = [climb([node for _, node in sorted(trees[name])]) for name in names]
    root, above = climb([subroot for subroot, _ in below])
    want = []
    for name, (subroot, paths), up in zip(names, below, above):
        for (_, node), path in zip(sorted(trees[name]), paths):
            beside = [digest for run, slot in path + up for k, digest in enumerate(run) if k != slot]
            want.append((name or "", node, subroot, root, digest(*beside)))
    columns = ("source", "leaf", "proof.subroot", "proof.root", merkle.path_digest(F.col("proof.path")))
    assert sorted((r[0] or "", *r[1:]) for r in got.select(*columns).collect()) == sorted(want)
    other = F.when(F.col("doc_id") % 2 == 0, digest("changed")).otherwise(F.col("leaf"))
    same = merkle.folded(other, F.col("proof.path")) == F.col("proof.root")
    assert got.filter(same != F.coalesce(F.col("doc_id") % 2 != 0, F.lit(True))).isEmpty()


def test_manifests_of_no_and_one_row(spark):
    rows = spark.createDataFrame([("x", None)], "leaf string, source string")
    assert merkle.with_proofs(rows.limit(0), "leaf", "source", "leaf").isEmpty()
    assert tuple(merkle.with_proofs(rows, "leaf", "source", "leaf").first()["proof"]) == ("x", "x", [])


# -- packing -----------------------------------------------------------------

def packed_rows(spark, lengths, **limits):
    rows = spark.createDataFrame([(n,) for n in lengths], "length int").withColumn("tokens", F.lit("clash"))
    filled = {}
    for r in packing.pack(rows, **limits).collect():
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    return {k: sorted(v) if k is not None else v for k, v in filled.items()}


def best_fit(lengths, most):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k in range(len(free)) if free[k] >= n]
        if fits:
            free[min(fits, key=free.__getitem__)] -= n
        else:
            free.append(most - n)
    return len(free)


def test_sequences_are_gapless_and_as_few_as_with_plain_best_fit(spark):
    random.seed(2)
    for lengths in ([random.randint(1, 100) for _ in range(900)], [60] * 41 + [40] * 39 + [7] * 30, [100] * 7 + [1], [3] * 500):
        got = packed_rows(spark, lengths, max_tokens=100)
        assert sorted(n for pieces in got.values() for _, n in pieces) == sorted(lengths)
        for pieces in got.values():
            ends = [0, *np.cumsum([n for _, n in pieces]).tolist()]
            assert [at for at, _ in pieces] == ends[:-1] and ends[-1] <= 100
        assert len(got) <= best_fit(lengths, 100)
    assert packed_rows(spark, []) == {}
    assert None in packed_rows(spark, [5, None, 0, 101, 5], max_tokens=100)


def test_every_limit_holds(spark):
    random.seed(3)
    lengths = [random.randint(1, 60) for _ in range(400)] + [90, 95]
    got = packed_rows(spark, lengths, max_tokens=100, max_documents=4, max_cost=3700)
    assert sorted(n for pieces in got.values() for _, n in pieces) == sorted(lengths)
    for pieces in got.values():
        sizes = [n for _, n in pieces]
        assert len(sizes) == 1 or (sum(sizes) <= 100 and len(sizes) <= 4 and sum(n * n for n in sizes) <= 3700)


def test_long_texts_are_cut_and_tokens_come_back(spark):
    random.seed(4)
    texts = ["", None, "one two", "word " * 5000, "x y " * 700] + ["".join(random.choices("the on", k=k * 9)) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = packing.token_pieces(F.col("text"), bpe.read_vocabulary(TOKENIZER), 2)
    pieces = docs.select("doc_id", F.posexplode(cut).alias("piece", "p")).select("doc_id", "piece", "p.*")
    packed = packing.pack(pieces).checkpoint()
    sequences = {r[0]: np.frombuffer(r[1], "<u4") for r in packing.sequences(packed).collect()}
    tokenizer, got = Tokenizer.from_file(TOKENIZER), {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert zlib.crc32(ids.tobytes()) == zlib.crc32(r["ids"]) and r["start"] == len(got.setdefault(r["doc_id"], []))
        assert len(ids) == 1024 or r["piece"] == 0
        got[r["doc_id"]] += ids.tolist()
    assert got == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}


# -- fill in the middle ------------------------------------------------------

def test_the_nth_place_is_found_in_every_kind_of_container():
    rng = np.random.default_rng(5)
    parts = [np.arange(10, 5000), rng.choice(65536, 300, replace=False) + 65536, rng.choice(65536, 30000, replace=False) + 5 * 65536,
             np.array([9 * 65536])]
    places = np.sort(np.concatenate(parts))
    known = fill_in_middle.PlaceSet(places)
    assert [kind for kind, *_ in known.containers] == ["runs", "array", "bitmap", "array"]
    assert [known.select(n) for n in range(len(places))] == places.tolist()


def test_examples_equal_plain_cuts_and_are_restored(spark):
    texts = [f"é{n}\n" * (n % 7) + "\n" * (n % 3) + "end" * (n % 2) for n in range(80)]
    texts += ["", None, "a <S> b", "<" * 5 + "\n<P", "\n" * 90_000, "ab\n" * 90_000, "\r\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a\nb\n"), (3, "a\nb")], "doc_id long, text string")
    for percent in (100, 40):
        example = fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"), percent=percent)
        rows = docs.select("doc_id", "text", example.alias("e"))
        for key, text, e, back in rows.select("*", fill_in_middle.restored(F.col("e.output"), F.col("e.form"))).collect():
            text = text or ""
            lines = re.findall(r"[^\n]*\n|[^\n]+", text)
            drawn = digest(f"7:{'' if key is None else key}")
            one, other, changed, order = (int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24))
            first, last = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
            prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
            form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
            if order % 100 < 50:
                form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
            sizes = len(prefix), len(middle)
            if not text or re.search("<[PSM]>", text) or changed % 100 >= percent:
                form, output, sizes = "plain", text, (None, None)
            assert tuple(e) == (output, form, len(lines), *sizes) and back == text
