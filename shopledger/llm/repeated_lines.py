"""Removal of lines that many documents repeat, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.text_columns import WHITE_SPACE, lower_ascii
from shopledger.sources.tables import ensure_checkpoint_dir, table_path


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``(document, n_lines, n_dropped, kept_text)`` for every row of ``docs``.

    ``document`` is the row as a struct, so no column of ``docs`` can clash;
    ``docs`` needs ``doc_id`` and ``text``. Texts are split at line feeds. Lines
    count as equal when they are so after stripping white space at both ends and
    lower-casing A-Z. A line of at least ``min_length`` characters that is found
    in at least ``min_documents`` documents stays only in the one with the
    largest id; all other lines stay in their order.

    A NULL or empty text is one empty line. A row without an id counts as no
    document and keeps all its lines. Rows that share an id count as one document.

    Lines are compared by 128 bits of hashes. Only hashes and positions are
    shuffled to find the repeated lines, first by line and document, so a line
    found everywhere is counted by many tasks. The texts move once, to meet the
    positions they lose.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("document.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("document")).select(
        "document", F.col("document.doc_id").alias("id"), F.xxhash64(text).alias("version")
    )
    line = F.btrim("line", F.lit(WHITE_SPACE))
    places = (
        rows.where("id IS NOT NULL")
        .select("id", "version", F.posexplode(F.split(lower_ascii(text), "\n")).alias("place", "line"))
        .select("id", "version", "place", line.alias("line"))
        .where(F.char_length("line") >= min_length)
        .select("id", "version", "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("more"))
        .groupBy("hash", "more", "id", "version")
        .agg(F.collect_list("place").alias("places"))
    )
    repeated = (
        places.groupBy("hash", "more", "id")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash", "more")
        .agg(F.count("one").alias("found"), F.max("id").alias("keeper"))
        .where(F.col("found") >= min_documents)
        .checkpoint()  # read back as a table, so that the join can split the documents of one very common line
    )
    dropped = (
        places.join(repeated, ["hash", "more"])
        .where("id <> keeper")
        .groupBy("id", "version")
        .agg(F.flatten(F.collect_list("places")).alias("dropped"))
    )
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (
        rows.join(dropped, ["id", "version"], "left")
        .select("document", "dropped", lines.alias("lines"))
        .select(
            "document",
            F.size("lines").cast("bigint").alias("n_lines"),
            F.coalesce(F.size(F.array_distinct("dropped")), F.lit(0)).cast("bigint").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), text)
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("kept_text"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of lines, how many are dropped, and the SHA-256 of what stays."""
    cleaned = drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
