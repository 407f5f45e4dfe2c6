"""Following the declared links between chat tables.

All links are equi-joins on object ids. Parents are small next to their
children, so Spark's planner broadcasts them when their measured size is
under the broadcast threshold and falls back to a sort-merge join otherwise;
adaptive execution splits the partitions of hot parent ids (one channel may
hold a tenth of all messages) when the sort-merge path is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (link name, child table, child column, parent table); the parent key is _id.
CHAT_LINKS = (
    ("channel_workspace", "channels", "id_workspace", "workspaces"),
    ("member_user", "members", "id_user", "users"),
    ("member_workspace", "members", "id_workspace", "workspaces"),
    ("message_channel", "messages", "chanel_id", "channels"),
    ("message_sender", "messages", "sender_member_id", "members"),
)


def attach(child: DataFrame, child_col: str, parent: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Left-join parent fields (parent column -> output name) on child_col = parent._id."""
    cols = [F.col("_id").alias("_parent_key")] + [F.col(src).alias(dst) for src, dst in fields.items()]
    p = parent.select(*cols)
    return (child.join(p, child[child_col] == p["_parent_key"], "left").drop("_parent_key"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, link: str) -> DataFrame:
    """Child rows whose non-null link value matches no parent _id."""
    parent_ids = parent.select(F.col("_id").alias("_parent_key"))
    return (child.filter(F.col(child_col).isNotNull())
            .join(parent_ids, F.col(child_col) == F.col("_parent_key"), "left_anti")
            .select(F.lit(link).alias("link"), F.col("_id").alias("child_id"),
                    F.col(child_col).alias("missing_id")))
