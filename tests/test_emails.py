"""Emails kept unique through a log, against a plain loop over the claims."""

import random

from recordyard.operators import emails


def refused(claims, users):
    held, out = dict(users), []
    for seq, action, user, email in sorted(claims):
        if action == "delete":
            held.pop(user, None)
        elif email is None or held.get(user) == email or email not in held.values():
            held[user] = email
        else:
            out.append(seq)
    return out


def test_claims_are_judged_in_order_together_and_in_groups(spark, out_dir):
    rng = random.Random(4)
    users = [(f"u{n}", rng.choice([None, *(f"e{rng.randint(0, 90)}" for _ in range(5))])) for n in range(80)]
    claims = []
    for seq in range(300):
        action = rng.choice(["create", "update", "update", "delete"])
        user = f"new:{seq}" if action == "create" else f"u{rng.randint(0, 60)}"
        claims.append((seq, action, user, None if action == "delete" or rng.random() < 0.1 else f"e{rng.randint(0, 150)}"))
    log = spark.createDataFrame(claims, "seq bigint, action string, user string, email string")
    stored = spark.createDataFrame(users, "_id string, email string")
    want = refused(claims, users)
    assert want
    for most in (1000, 0):
        got = emails.refused_claims(log, stored, f"{out_dir}/{most}", most)
        assert sorted(r[0] for r in got.collect()) == want
    assert emails.refused_claims(log.limit(0), stored, f"{out_dir}/none", 0).isEmpty()


def test_a_long_chain_takes_one_pass(spark, out_dir, monkeypatch):
    passes = []
    fold = emails.sorted_fold
    monkeypatch.setattr(emails, "sorted_fold", lambda *args: passes.append(1) or fold(*args))
    for size in (2, 50):  # each user takes the email that the one before has just given up
        users = [(f"u{n}", f"e{n}") for n in range(size)]
        claims = [(n, "update", f"u{n}", f"e{n - 1}" if n else "free") for n in range(size)] + [(size, "create", "new", "e0")]
        got = emails.refused_claims(spark.createDataFrame(claims, "seq bigint, action string, user string, email string"),
                                    spark.createDataFrame(users, "_id string, email string"), f"{out_dir}/{size}")
        assert [r[0] for r in got.collect()] == [size]
    assert len(passes) == 2
