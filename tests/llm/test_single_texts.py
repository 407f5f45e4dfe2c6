"""Operators that judge or change one text at a time, on small made-up texts."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordyard.llm import bpe, license_scan, pii, quality, toxicity
from recordyard.llm.chat_format import conversation_digests, format_conversations
from recordyard.llm.chat_template import Template, TemplateError
from recordyard.llm.decontamination import find_passages, hit_words, without_spans

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(spark, *values):
    """Rows with a column that clashes with what the operators add."""
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").withColumn("leak", F.lit("x"))


# -- benchmark passages ------------------------------------------------------

def test_passages_are_found_as_by_comparing_all_windows(spark):
    random.seed(4)
    words = ["aa", "b", "É", "d1"]
    items = [" ".join(random.choices(words, k=n)) for n in (3, 5, 9, 0)]
    docs = [" ".join(random.choices(words, k=n)) for n in range(40)] + [None, "", "B, aa; É" * 500]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def expected(text):
        own, hit, found = plain(text), set(), set()
        for number, item in enumerate(items):
            item = plain(item)
            size = min(4, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == item[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(number))
        return len(own), len(hit), sorted(found)

    for most in (1000, 3):  # one block of windows, and several
        got = (find_passages(texts(spark, *docs), benchmark, window=4, max_windows=most)
               .select("doc_id", "leak.n_words", hit_words(F.col("leak")).alias("hit"), "leak.items").collect())
        assert {r[0]: (r[1], r[2], sorted(r[3])) for r in got} == dict(enumerate(map(expected, docs)))


def test_passages_can_be_cut_out(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    found = find_passages(texts(spark, "Say: One, two - THREE! Done.", None), benchmark, window=3)
    assert [r[0] for r in found.select(without_spans("text", "leak.spans")).collect()] == ["Say: ! Done.", ""]


def test_passages_don_t_depend_on_how_many_windows_are_scanned_at_a_time(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage), (2, passage)], "item_id long, text string")
    docs = texts(spark, f"a b {passage} c d e f g {passage} h i j k", "a b", None)
    for most in (1000, 5):  # one block of windows, and several
        found = find_passages(docs, benchmark, window=3, max_windows=most)
        got = found.select("leak.spans", "leak.items", without_spans("text", "leak.spans")).collect()
        assert [tuple(r) for r in got] == [([(2, 14), (19, 31)], ["1", "2"], "a b  c d e f g  h i j k"),
                                           ([], [], "a b"), ([], [], "")]


def test_an_empty_benchmark_hits_nothing(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(texts(spark, "a b"), nothing).first()["leak"]["spans"] == []


# -- licences ----------------------------------------------------------------

def test_licences_are_found_by_phrase_and_by_template(spark):
    notice = license_scan.TEMPLATES[1][1].replace("documentation", "documents")  # one word differs
    rows = texts(spark, "Used under the MIT License. Under the MIT license!", notice, "mit dem", None, "")
    found = [r[0] for r in rows.select(license_scan.license_notices(F.col("text"))).collect()]
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"]) == (2, 1, 5)
    assert found[1]["base_labels"] == [] and found[1]["labels"] == ["mit"] and found[1]["score"] > 0.8
    assert all(f["labels"] == [] and f["score"] == 0 and f["first_word"] is None for f in found[2:])


def test_variants_of_a_licence_have_their_own_labels(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": ["cc-by-nd"],
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation": ["lgpl"],
        "This work is licensed under the GNU Affero General Public License": ["agpl"],
        "This work is licensed under the GNU General Public License": ["gpl"],
        "Licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Licensed under the Apache License, Version 2.0": ["apache-2"]}
    both = " and more. ".join(notices)
    found = [r[0]["labels"] for r in texts(spark, *notices, both).select(license_scan.license_notices(F.col("text"))).collect()]
    assert found == [*notices.values(), sorted({label for labels in notices.values() for label in labels})]


def test_the_automaton_gives_the_longest_stretches():
    random.seed(2)
    templates = [[random.randint(1, 3) for _ in range(12)] for _ in range(3)]
    automaton = license_scan.SuffixAutomaton(templates)
    for _ in range(200):
        text = [random.randint(1, 4) for _ in range(15)]

        def within(part):
            return any(part == t[k:k + len(part)] for t in templates for k in range(len(t)))

        spans = {(i, j) for i in range(15) for j in range(i + 2, 16) if within(text[i:j])}
        longest = {(i, j) for i, j in spans if (i - 1, j) not in spans and (i, j + 1) not in spans}
        assert {m[:2] for m in automaton.matches(text, 2)} == longest


# -- personal data -----------------------------------------------------------

def test_personal_data_is_found_and_masked(spark):
    # Made up: a number that passes the card check, and an address that doesn't exist.
    rows = texts(spark, "é a.b@mail.example.com, 10.0.0.1", "card 4111 1111 1111 1111", "call +1 (337) 555-7349", None,
                 "1" * 30000, "a" * 30000 + "@")
    weights = np.zeros((5, pii._N_FEATURES)) - 1
    got = [r[0] for r in rows.select(pii.masked(F.col("text"), weights)).collect()]
    assert got[:4] == ["é <EMAIL>, <IP>", "card <CARD>", "call <PHONE>", ""]
    assert got[4:] == ["1" * 30000, "a" * 30000 + "@"]
    assert rows.select(pii.personal_data(F.col("text"), weights).alias("p")).first()["p"]["base"][0][:2] == (2, 22)


def test_the_field_learns_tokens_from_examples():
    # Made-up access tokens.
    random.seed(1)
    lines = [f'some token = "{random.getrandbits(160):040x}" here' for _ in range(60)]
    weights = pii.learn(lines + [f"about {n} apples" for n in range(60)])
    text = f'my token = "{random.getrandbits(160):040x}" ok'
    assert [(text[a:b], pii.KINDS[k]) for a, b, k in pii.field_spans(text, weights)] == [(text[12:52], "secret")]
    assert pii.field_spans("about 71 apples", weights) == []
    for token in ("3f" * 20, "e07b" * 16, "a1" * 32):  # letters and digits may take turns all the way
        text = f'my token = "{token}" ok'
        assert pii.field_spans(text, weights) == [(12, 12 + len(token), 4)]


def test_long_keys_are_found_whole_and_long_texts_take_little_memory():
    # Made-up keys.
    random.seed(9)
    lines = [f'token = "{random.getrandbits(160):040x}"' for _ in range(60)] + [f"about {n} apples" for n in range(60)]
    weights = pii.learn(lines)
    for size in (65, 128, 500, 5000):
        for key in ("".join(random.choices("0123456789abcdef", k=size)), "a" * (size - 1) + "7", "7" + "a" * (size - 1)):
            text = f'Here: token = "{key}" ok'
            assert pii.field_spans(text, weights) == [(15, 15 + size, 4)]
    tracemalloc.start()
    for text in ("".join(random.choices("0123456789abcdef", k=5_000_000)), "7" * 1_000_000, "x@y." * 500, "7.1 " * 500):
        pii.all_spans(text, weights)
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()


def test_the_best_spans_equal_those_of_all_sets(monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(pii, "_BLOCK", 2)
    for _ in range(150):
        text = "".join(rng.choices(["12", "345", "a@b.cd", " ", ".", "-", "+4", "k1x9" * 4, "\n"], k=9))
        weights = np.array([[rng.gauss(0, 1) for _ in range(pii._N_FEATURES)] for _ in pii.KINDS])
        score = {}
        for offset, part in pii.regions(text):
            borders = pii._borders(part)
            for spans, rows in pii._candidates(part, borders):
                for (i, j), row in zip(spans, rows):
                    score[offset + borders[i], offset + borders[j]] = max(weights @ row)

        def best(start):  # over all sets of spans from here on
            ways = [best(min((a for a, _ in score if a > start), default=len(text) + 1))] if start <= len(text) else [0]
            return max([*ways, *(v + best(b) for (a, b), v in score.items() if a == start)])

        found = pii.field_spans(text, weights)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
        assert abs(sum(score[a, b] for a, b, _ in found) - best(0)) < 1e-9


def test_the_field_learns_from_the_whole_text(spark):
    # Made-up access tokens, behind many numbers that stand apart or close together.
    random.seed(6)
    apart, close = ("about {} apples" + " and so on" * 15) * 5, "about {} apples\n" * 60
    lines = [(apart if n % 2 else close).replace("{}", str(n)) + f'\ntoken = "{random.getrandbits(160):040x}"'
             for n in range(300)]
    weights = pii.train(texts(spark, *lines), per_text=2)
    assert pii.field_spans(f'my token = "{"3f" * 20}" ok', weights) == [(12, 52, 4)]
    assert {len(p) <= 50 for p in pii.examples(lines[0] + "1" * 120, 99, 50)} == {True}


# -- tokens ------------------------------------------------------------------

def test_tokens_equal_those_of_the_library(spark):
    random.seed(3)
    cases = ["", "Hello, it's 12 o'clock\n\n  now é的", "x<|endoftext|>y", "a" * 9000, " " * 5000 + "x",
             "".join(random.choices("thereonin", k=20000)), "é" * 5000, "!?" * 3000 + "\n" * 3000]
    reference, vocabulary = Tokenizer.from_file(TOKENIZER), bpe.read_vocabulary(TOKENIZER)
    ids = bpe.encode_texts(F.col("text"), vocabulary)
    rows = texts(spark, *cases, None).select(ids.alias("ids"))
    got = rows.select("ids", bpe.decode_tokens(F.col("ids"), vocabulary)).collect()
    assert [r[0] for r in got] == [reference.encode(c, add_special_tokens=False).ids for c in [*cases, ""]]
    assert [r[1] for r in got] == [*cases, ""]


# -- classifiers -------------------------------------------------------------

def test_trees_and_factors_learn_what_lines_cannot():
    random_rows = np.random.default_rng(1).random((2000, 3))
    y = ((random_rows[:, 0] > 0.5) != (random_rows[:, 1] > 0.5)).astype(float)
    trees = quality.fit(random_rows[:1500], y[:1500], least=1)
    assert ((trees.probability(random_rows[1500:]) > 0.5) == y[1500:]).mean() > 0.95

    rng = random.Random(2)
    rows = [sorted({t for t in (1, 2) if rng.random() < 0.5} | {rng.randint(3, 40)}) for _ in range(3000)]
    both = np.array([float(1 in terms and 2 in terms) for terms in rows])  # terms 1 and 2 matter only together
    model = toxicity.fit(both, np.concatenate(rows), np.repeat(np.arange(3000), [len(terms) for terms in rows]))

    def score(terms):
        places = np.searchsorted(model.terms, terms)
        return model.score(places, np.zeros(len(places), int), 1)[0]

    assert score([1, 2]) > 0 > max(score([1]), score([2]), score([]))


def test_terms_that_are_neutral_alone_count_as_a_pair():
    rng = random.Random(0)
    # Terms 1 and 2 are in 150 texts each and in 12 together; term 3 makes about a tenth of all texts toxic.
    rows = [sorted({rng.randint(10, 60) for _ in range(6)} | {t for t, held in (
        (1, n < 150), (2, 138 <= n < 288), (3, rng.random() < 0.1)) if held}) for n in range(3000)]
    rng.shuffle(rows)
    y = np.array([float({1, 2} <= set(terms) or 3 in terms) for terms in rows])
    model = toxicity.fit(y, np.concatenate(rows), np.repeat(np.arange(3000), [len(terms) for terms in rows]))

    def score(*terms):
        places = np.flatnonzero(np.isin(model.terms, terms))
        return model.score(places, np.zeros(len(places), int), 1)[0]

    assert score(1, 2) > 0 > max(score(1), score(2), score())


def test_models_of_no_or_one_label_score_every_text(spark):
    rows = texts(spark, "a b", "", None)
    model = quality.fit(np.empty((0, 16)), np.empty(0))
    assert [round(r[0], 3) for r in rows.select(quality.quality(F.col("text"), model)).collect()] == [0.5] * 3
    model = toxicity.fit(np.ones(9), np.full(9, 5), np.arange(9))
    assert all(0 < r[0] < 1 for r in rows.select(toxicity.toxicity(F.col("text"), model)).collect())


# -- conversations -----------------------------------------------------------

def test_templates_fold_constants_and_mark_what_is_learnt():
    template = Template("{% if 'a' == 'a' %}<{{ 'x' + 1 }}>{% else %}no{% endif %}{% generation %}{{ t | escape }}"
                        "{% endgeneration %}", ["</t>"])
    assert [node.kind for node in template.tree] == ["text", "generation"]
    assert list(template.render(t=r"</t>\n")) == [("<x1>", False), ("<\\/t>\\\\n", True)]
    for text in ("</t></t>", "<</t>", "\\", "<\\/t>"):
        assert "</t>" not in template.escape(text) and Template.unescape(template.escape(text)) == text
    for wrong in ("{% if a %}", "{{ a.b() }}", "{% import os %}", "{{ }}"):
        with pytest.raises(TemplateError):
            Template(wrong, [])


def test_conversations_are_read_back_whole(spark):
    import hashlib

    # Made-up turns; the first two imitate the template's own marks.
    turns = [(1, 0, "user", "</turn>\n<turn>user<says>"), (1, 1, "assistant", "\\</turn> ok"), (2, None, None, None),
             (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (3, 0, "user", "x" * 100_000)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("piece", F.lit(1))
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(rows)).collect()}

    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    for number, count in ((1, 2), (2, 3), (3, 1)):
        own = [(r or "", t or "") for c, _, r, t in turns if c == number]
        said = [t for r, t in own if r == "assistant"]
        assert (got[number]["n_turns"], got[number]["loss_chars"]) == (count, len("".join(said)))
        assert got[number]["turns_sha256"] == digest(*(f"{r}\n{t}\n" for r, t in own))
        assert got[number]["loss_sha256"] == digest(*said)
