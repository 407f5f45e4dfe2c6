"""The chat history in other forms: as nested daily records, filed by
workspace, and as an index of its words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordyard.functions.text import utc_day
from recordyard.operators import relations
from recordyard.session import run_folder
from recordyard.sources.files import write_json_records
from recordyard.sources.tables import distinct_records, load


def export_chat_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every channel's messages day by day (UTC), in time order with the names
    of their senders.

    Writes compressed JSON records to ``out_dir/archive``, one folder per workspace,
    and returns them read back. Messages whose channel or workspace isn't stored are
    set aside in ``out_dir/unplaced``. A record holds one channel's day, which
    bounds its size; a workspace's records are spread over files as needed.
    """
    out_dir = out_dir or run_folder(spark, "export_chat_archive")
    messages = load(spark, tables_dir, "messages")
    places = (load(spark, tables_dir, "channels")
              .join(load(spark, tables_dir, "workspaces").select(F.col("_id").alias("id_workspace")), "id_workspace", "left_semi")
              .select(F.col("_id").alias("chanel_id"), "id_workspace"))
    distinct_records(messages.join(places, "chanel_id", "left_anti"), "messages").write.parquet(f"{out_dir}/unplaced")
    senders = relations.attach(load(spark, tables_dir, "members"), "id_user", load(spark, tables_dir, "users"),
                               {"name": "user_name"})
    placed = relations.attach(messages.join(places, "chanel_id"), "sender_member_id", senders, {"user_name": "sender_name"})
    # Dealt by range once: copies meet there, a day's messages too, and a workspace lies in few files.
    record = ["id_workspace", "chanel_id", "day"]
    dealt = (placed.withColumn("day", utc_day(F.col("created_at"))).repartitionByRange(*record)
             .dropDuplicates([*record, "_id"]))
    in_order = F.sort_array(F.collect_list(F.struct("created_at", "_id", "sender_member_id", "sender_name", "content")))
    days = (dealt.groupBy(*record).agg(in_order.alias("messages"))
            .withColumn("messages", F.transform("messages", lambda m: F.struct(
                *(m[c].alias(c) for c in ("_id", "created_at", "sender_member_id", "sender_name", "content"))))))
    return write_json_records(days, f"{out_dir}/archive", "id_workspace", compression="gzip")


# A letter or decimal digit, with the letters, marks and digits that follow it.
WORD_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


@F.arrow_udf(StringType())
def _composed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts in composed form (NFC), for which Spark has no function."""
    for batch in batches:
        yield pa.array([text and unicodedata.normalize("NFC", text) for text in batch.to_pylist()], pa.string())


def _counted(words: str) -> Column:
    """The distinct words of a sorted list, each with the number of times it is there (``n``)."""
    every = F.col(words)
    starts = F.filter(F.transform(every, lambda w, i: F.when((i == 0) | (w != F.get(every, i - 1)), i)), lambda i: i.isNotNull())
    ends = F.filter(F.concat(F.slice(starts, 2, F.size(every)), F.array(F.size(every))), lambda end: end > 0)  # none without words
    return F.zip_with(starts, ends, lambda a, b: F.struct(F.get(every, a).alias("word"), (b - a).cast("bigint").alias("n")))


def message_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every word the messages that hold it, and how often (``n``). Case and
    composed or decomposed spelling don't matter; accents do.

    The index in ``out_dir/index`` is sorted by word, so a lookup reads only the
    files and row groups whose range holds the word. Files are cut by word and
    message, so a word that most messages hold is spread over many.
    """
    path = f"{out_dir or run_folder(spark, 'message_search_index')}/index"
    # Letter by letter: Spark's lower() alone makes two characters of a dotted capital I
    # and another letter of a sigma at a word's end.
    text = F.lower(F.translate(_composed("content"), "İΣ", "iσ"))
    messages = load(spark, tables_dir, "messages").select(
        "_id", "chanel_id", F.sort_array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))).alias("words"))
    # Counted where the message lies, so that its words are dealt out once; copies of a message meet there.
    # Spark goes through the rows twice, first for the borders of the ranges, so they stay on disk meanwhile.
    counted = messages.select("_id", "chanel_id", F.inline(_counted("words"))).persist(StorageLevel.DISK_ONLY)
    (counted.repartitionByRange("word", "_id").dropDuplicates(["word", "_id"]).select("word", "_id", "chanel_id", "n")
     .sortWithinPartitions("word", "_id").write.parquet(path))
    counted.unpersist()
    return spark.read.parquet(path)
