"""Jobs over many files or long tables deal their rows out as often as they must, not more."""

import datetime as dt
import os
import re

from pyspark.sql.readwriter import DataFrameWriter

from recordyard.plans import archive
from recordyard.sources.tables import TABLE_DDL


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _shuffles(monkeypatch, write):
    """The number of shuffles behind each table or folder of records written with ``write``, by its name."""
    found, original = {}, getattr(DataFrameWriter, write)

    def noted(self, path, *args, **kwargs):
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        found[os.path.basename(path)] = len(re.findall(r"\bExchange ", plan))
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, write, noted)
    return found


def test_words_are_dealt_out_once(spark, out_dir, monkeypatch):
    found = _shuffles(monkeypatch, "parquet")
    archive.message_search_index(spark, _odd(), out_dir)
    assert found == {"index": 1}


def test_words_are_counted_once_and_not_kept_after_the_index_is_written(spark, out_dir, monkeypatch):
    plans, original = [], DataFrameWriter.parquet
    # Messages made up for this test: a copy, one without content and two without words.
    rows = [(i, "c", "m", text, dt.datetime(2024, 1, 1)) for i, text in
            [("1", "No, no!"), ("1", "No, no!"), ("2", None), ("3", ""), ("4", "_ ?"), ("5", "no more")]]
    spark.createDataFrame(rows, TABLE_DDL["messages"]).write.parquet(f"{out_dir}/messages.parquet")

    def noted(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = archive.message_search_index(spark, out_dir, f"{out_dir}/words")
    assert sorted(map(tuple, got.collect())) == [("more", "5", "c", 1), ("no", "1", "c", 2), ("no", "5", "c", 1)]
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_archived_messages_are_dealt_out_once_after_their_senders_are_found(spark, out_dir, monkeypatch):
    found = _shuffles(monkeypatch, "json")
    archive.export_chat_archive(spark, _odd(), out_dir)
    assert found == {"archive": 3}  # two are the sides of the join with senders
