"""Turns raw documents into token ids for training.

Low-quality documents go first, since every later stage then has less to do.
Of each group of near copies one document stays, documents that quote the
benchmark go, personal data is masked, and what is left is encoded. Every
stage but the last returns documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.llm import bpe, decontamination, pii, quality, shingle_join
from recordyard.llm.jobs import tokenizer_file
from recordyard.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labelled ones."""
    model = quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.withColumn("_score", quality.quality(F.col("text"), model)).filter("_score >= 0.7").drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Exactly one document of each group of near copies: the one with the
    smallest id. Rows without an id come last, and of rows that share an id any
    one stays. Texts without words are no copies and all stay."""
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:  # ids don't tell the rows apart, so these get numbers in the order of their ids
        folder = run_folder(spark, "numbered")
        (docs.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(0))  # by chance, so that a frequent id fills many tasks
         .withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder))
        rows = spark.read.parquet(folder)
    copies = shingle_join.near_duplicates(rows, "_row").filter("_row != component_id").select("_row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontamination.find_passages(docs, benchmark, into="_leak")
    return found.filter(F.size("_leak.spans") == 0).drop("_leak")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = pii.masked(F.col("text"), pii.train(docs))
    return (docs.withColumn("_clean", clean)
            .withColumn("text", F.when(F.col("text").isNotNull(), F.col("_clean")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    vocabulary = bpe.read_vocabulary(tokenizer_file())
    return docs.select("doc_id", "lang", "source", bpe.encode_texts(F.col("text"), vocabulary).alias("ids"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table. Each stage's result is written
    to the checkpoint folder, so a lost executor never repeats earlier stages."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
