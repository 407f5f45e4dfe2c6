"""The corpus operators applied to the stored tables.

Each job takes a session and the folder that holds the tables, reads whole
tables and returns one row per document, page or vector. Long results (token
ids, lists of spans) are returned as digests that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.llm import bpe, chat_format, decontamination, fill_in_middle, license_scan, merkle, packing
from recordyard.llm import pii, pivot_index, quality, shingle_join, toxicity, url_filter
from recordyard.llm.training import held_out


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and learnt text back from the result."""
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    found = decontamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    items = F.array_sort("leak.items")
    return (found.select("doc_id", "leak", decontamination.hit_words(F.col("leak")).alias("n_hit"))
            .select("doc_id", "leak.n_words", "n_hit", F.size("leak.items").cast("long").alias("n_items"),
                    _digest(items).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Which licences each document names or quotes."""
    found = license_scan.license_notices(F.col("text"))
    return (_table(spark, tables, "documents").select("doc_id", found.alias("f"))
            .select("doc_id", "f.n_words", "f.n_base", "f.first_word", "f.last_word",
                    F.array_join("f.base_labels", ",").alias("base_labels"),
                    F.array_join("f.labels", ",").alias("labels"), "f.score"))


def blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each page was on a block list when it was fetched, and on which."""
    return (url_filter.filter_urls(captures, entries)
            .select("page_id", "fetched_at", "filtered.host", "filtered.blocked",
                    F.array_join(F.transform("filtered.entries", lambda e: F.concat_ws(":", e["list"], e["domain"])), ",")
                    .alias("entries")))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_duplicates(_table(spark, tables, "documents"))


def _scored(documents: DataFrame, score: Column, least: float) -> DataFrame:
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learnt from labelled ones."""
    documents = _table(spark, tables, "documents")
    model = toxicity.train(documents, _table(spark, tables, "labels"))
    return _scored(documents, toxicity.toxicity(F.col("text"), model), 0.3)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where personal data stands in each document."""
    documents = _table(spark, tables, "documents")
    found = pii.personal_data(F.col("text"), pii.train(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))

    return (documents.select("doc_id", found.alias("f"))
            .select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                    _digest(listed("f.base")).alias("base_sha256"), F.array_join(listed("f.spans"), ",").alias("spans")))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    vocabulary = bpe.read_vocabulary(tokenizer or tokenizer_file())
    return (_table(spark, tables, "documents").select("doc_id", bpe.encode_texts(F.col("text"), vocabulary).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
                    F.sha2(bpe.decode_tokens(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labelled ones."""
    documents = _table(spark, tables, "documents")
    model = quality.train(documents, _table(spark, tables, "labels"))
    return _scored(documents, quality.quality(F.col("text"), model), 0.7)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links between near-identical embeddings of the same label, and which to keep."""
    return pivot_index.similar_vectors(_table(spark, tables, "embeddings"))


def checked_copies(copies: DataFrame) -> DataFrame:
    """Checks copies of documents against the manifest of the originals.

    ``copies`` are documents with ``received``, the text as it arrived elsewhere.
    """
    def digest(text: str) -> Column:
        return merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    leaves = copies.select("doc_id", "source", digest("text").alias("leaf"), digest("received").alias("received"))
    return (merkle.with_proofs(leaves, "leaf", "source", "doc_id")
            .withColumn("folded_root", merkle.folded(F.col("received"), F.col("proof.path")))
            .select("doc_id", "leaf", "proof.subroot", "proof.root", merkle.path_digest(F.col("proof.path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("proof.root")).alias("verified")))


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Where the tokens of each document go when all are packed for training."""
    vocabulary = bpe.read_vocabulary(tokenizer or tokenizer_file())
    pieces = (_table(spark, tables, "documents")
              .select("doc_id", F.posexplode(packing.token_pieces(F.col("text"), vocabulary, end)).alias("piece", "p"))
              .select("doc_id", "piece", F.col("p.start").cast("long").alias("start"), F.col("p.length").cast("long").alias("length"),
                      F.crc32("p.ids").alias("ids_crc32")))
    return packing.pack(pieces)


def middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text restored from it."""
    example = fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))
    original = fill_in_middle.restored(F.col("e.output"), F.col("e.form"))
    return (_table(spark, tables, "documents").select("doc_id", example.alias("e"))
            .select("doc_id", "e.n", "e.form", "e.prefix_chars", "e.middle_chars",
                    F.sha2(F.col("e.output").cast("binary"), 256).alias("output_sha256"),
                    F.sha2(original.cast("binary"), 256).alias("restored_sha256")))
