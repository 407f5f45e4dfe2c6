"""Emails that stay unique through a log of claims.

Whether a user may take an email depends on who holds it at that moment, and so
on earlier claims of other users. Claims are therefore replayed in order, but
only among users who can affect each other: those linked by emails that several
of them hold or claim. Each such group is one ordered pass, however long a chain
of claims within it is.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordyard.operators.components import connected_components
from recordyard.operators.folds import sorted_fold

MOST_TOGETHER = 1_000_000  # events that one task may replay without being split into groups


class EmailReplay:
    """Who holds which email in one group of users."""

    def __init__(self, key: tuple) -> None:
        self.email: dict[str, str | None] = {}
        self.holders: Counter = Counter()

    def apply(self, r: dict) -> list[dict]:
        user, email, own = r["user"], r["email"], self.email.get(r["user"])
        if r["action"] == "held":  # by users that make no call
            self.holders[email] += r["n"]
            return []
        if r["action"] in ("create", "update") and email is not None and email != own and self.holders[email]:
            return [{"seq": r["seq"]}]
        if own is not None:
            self.holders[own] -= 1
        self.email.pop(user, None)
        if r["action"] != "delete" and email is not None:
            self.email[user] = email
            self.holders[email] += 1
        return []

    def finish(self) -> list[dict]:
        return []


def refused_claims(claims: DataFrame, users: DataFrame, folder: str, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``seq`` of each claim of an email that another user holds at that point.

    ``claims`` has ``seq``, ``action`` (create, update or delete), ``user`` and
    ``email``; a null email is free to all. ``users`` are the stored ones.
    Stored users who make no call only count per email. Up to ``most_together``
    events are replayed together, more in groups.
    """
    spark = claims.sparkSession
    claims.write.parquet(f"{folder}/claims")
    claims = spark.read.parquet(f"{folder}/claims")
    stored = users.filter("email is not null").select(F.col("_id").alias("user"), "email")
    active = claims.select("user").distinct()
    claimed = claims.filter("email is not null").select("email").distinct()
    held = stored.join(claimed, "email", "left_semi").join(active, "user", "left_anti").groupBy("email").agg(F.count("user").alias("n"))
    first, nobody, one = F.lit(-(1 << 60)).alias("seq"), F.lit(None).cast("string").alias("user"), F.lit(1).cast("bigint").alias("n")
    (claims.select("seq", "action", "user", "email", one)
     .union(stored.join(active, "user", "left_semi").select(first, F.lit("stored"), "user", "email", one))
     .union(held.select(first, F.lit("held"), nobody, "email", "n")).write.parquet(f"{folder}/events"))
    events = spark.read.parquet(f"{folder}/events")
    if events.count() <= most_together:
        events = events.withColumn("group", F.lit(""))
    else:
        events = _grouped(events)
    return sorted_fold(events, ["group"], ["seq"], EmailReplay, "seq bigint")


def _grouped(events: DataFrame) -> DataFrame:
    """Events with the group of their user or email; users who compete with
    nobody are left out, since all their claims succeed."""
    user, email = F.concat(F.lit("user:"), "user"), F.concat(F.lit("email:"), "email")
    rivals = (events.filter("email is not null").select("email", "user", F.when(F.col("action") == "held", F.col("n")).alias("more"))
              .groupBy("email").agg(F.min("user").alias("a"), F.max("user").alias("b"), F.max("more").alias("more"))
              .filter("a != b or (a is not null and more > 0)").select("email"))
    links = events.filter("user is not null").join(rivals, "email", "left_semi").select(user.alias("a"), email.alias("b"))
    groups = connected_components(links.distinct()).toDF("_node", "group")
    return events.withColumn("_node", F.coalesce(user, email)).join(groups, "_node").drop("_node")
