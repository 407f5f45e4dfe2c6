"""A Merkle manifest: one digest for a whole dataset, and proofs for its rows.

Rows are the leaves of a tree per group (such as a source), and the groups'
roots are the leaves of one more tree. A parent is the digest of up to 16
consecutive children. Conditional aggregates spread the children over 16
columns of their parent's row: joining all columns gives what is hashed, and
leaving one out gives the siblings of that child. With its siblings on the
way up, a row can be checked against the root without any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordyard.llm.ranks import numbered
from recordyard.session import run_folder

FANOUT = 16
_SLOTS = [f"c{slot}" for slot in range(FANOUT)]
_NO_PATH = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its number of UTF-8 bytes, a colon and
    its text, so that no two rows give the same bytes; a null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: a row per parent with its children's digests side by side."""
    slot = F.col("place") % FANOUT
    children = [F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_SLOTS)]
    return (nodes.filter("size > 1")
            .groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(*children).withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS).cast("binary"), 256)))


def _with_path(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with ``path``: the siblings to the left and right of the node,
    then those of its parent, and so on. A tree's root has none."""
    above = parents.select("tree", F.col("place").alias("_parent"), F.struct(*_SLOTS, "path").alias("_above"))
    slot = F.col("place") % FANOUT
    left = F.concat_ws("", *(F.when(slot > k, F.col(f"_above.{name}")) for k, name in enumerate(_SLOTS)))
    right = F.concat_ws("", *(F.when(slot < k, F.col(f"_above.{name}")) for k, name in enumerate(_SLOTS)))
    path = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("_above.path"))
    return (nodes.withColumn("_parent", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "_parent"], "left")
            .withColumn("path", F.coalesce(path, F.array().cast(_NO_PATH))).drop("_parent", "_above"))


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (``tree``, ``place``, ``size``, ``digest``) with their path, and
    the root of each tree (``tree``, ``digest``). Every level is written to the
    checkpoint folder and has a sixteenth of the rows below it."""
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "manifest")
    levels, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        _parents(levels[-1]).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        most = -(-most // FANOUT)
    roots = nodes.filter("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.union(level.filter("size = 1").select("tree", "digest"))
    known = levels[-1].withColumn("path", F.array().cast(_NO_PATH))
    for level in reversed(levels[:-1]):
        known = _with_path(level, known)
    return known, roots


def with_proofs(leaves: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``leaves`` with ``proof``: a struct of ``subroot`` (of the row's group),
    ``root`` (of all rows) and ``path`` (what ``folded`` needs).

    Column ``leaf`` holds each row's digest. Within a group, leaves stand in
    ascending ``order``, then by digest; rows that are equal in both give the
    same root in any order. Groups stand in ascending order. Nulls come first
    and form a group like any other. The other columns may have any name; only
    ``proof`` is replaced. An empty table has no proofs.
    """
    kept = [name for name in leaves.columns if name != "proof"]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(leaf).alias("digest"),
                          F.col(order).alias("rank"))
    nodes = nodes.repartitionByRange("tree", "rank", "digest").sortWithinPartitions("tree", "rank", "digest")
    rows, subroots = _grow(numbered(nodes.drop("rank"), "tree"))
    groups = (subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
              .repartitionByRange("group").sortWithinPartitions("group"))
    groups, roots = _grow(numbered(groups, "tree"))
    root = roots.first()
    above = groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("up"))
    proof = F.struct("subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                     F.concat("path", "up").alias("path"))
    return rows.join(above, "tree").select("row.*", proof.alias("proof"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up. It
    equals the manifest's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), "").cast("binary"), 256)
