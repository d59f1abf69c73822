"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is all that the
stage before it kept, and is written as Parquet before the next one reads it. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.benchmark_overlap import benchmark_overlap
from shopledger.llm.byte_pair_encoding import encode_documents, vocabulary
from shopledger.llm.near_duplicates import near_duplicates
from shopledger.llm.quality import KEEP_FROM, quality_score, train_quality_model
from shopledger.llm.repeated_lines import drop_repeated_lines
from shopledger.llm.text_columns import WHITE_SPACE, with_text
from shopledger.sources.tables import table_path, work_root


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    score = quality_score(spark, train_quality_model(docs, labels))
    return docs.where(score(F.col("text")) >= KEEP_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.select(with_text(F.col("document"), docs.columns, F.col("kept_text")).alias("document")).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: shingles of five words, similarity 0.8 or more.

    Rows are told apart by a number of their own, so repeated rows and copies
    without an id count too. Of blank texts, which resemble nothing, only rows
    repeated under the same id are dropped.
    """
    # Written once, since numbers given while reading could differ between two reads.
    folder = work_root(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    texts = rows.select("row", "document.doc_id", "document.text")
    copies = near_duplicates(texts.select(F.col("row").alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias("row"))
    blank = texts.where(F.coalesce(F.btrim("text", F.lit(WHITE_SPACE)), F.lit("")) == "")
    repeated = blank.select("row").join(blank.groupBy("doc_id", "text").agg(F.min("row").alias("row")), "row", "left_anti")
    return rows.join(copies.union(repeated), "row", "left_anti").select("document.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no passage of a benchmark item occurs, judged by their text whatever their ids."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    digest = F.sha2(F.col("text"), 256)
    found = benchmark_overlap(docs.select(digest.alias("doc_id"), "text"), items).where("n_hit > 0")
    return docs.join(found.select(F.col("doc_id").alias("found")), digest == F.col("found"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: the token ids of every document, four little-endian bytes each."""
    return encode_documents(docs, vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_copies),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay in a new folder under ``spark.checkpoint.dir``."""
    folder = work_root(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
