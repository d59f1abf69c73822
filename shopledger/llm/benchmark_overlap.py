"""Benchmark passages inside documents, found by a prefix-filtered set join.

A document that repeats ten consecutive words of a benchmark item would teach a
model the answer. Every such window of an item has to occur whole, so it is
enough to look for its rarest word: windows are joined to the documents on that
one word only. The word's place in the window then fixes where the window would
start and end, and the words there are compared one by one.

Most words of the documents are in no such join. A bitmap of a fixed size, with a
bit for the hash of every word that counts, drops nearly all others while the texts
are read. The larger the benchmark, the more words pass by chance, which costs time
but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.text_columns import lower_ascii
from shopledger.sources.tables import ensure_checkpoint_dir, table_path

#: The bitmap's size in 64-bit numbers: 256 KB, in which 200,000 words let one in ten others pass.
BITMAP_LONGS = 1 << 15


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z (after lower-casing A-Z) and all characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """``(window, items)``: every distinct run of ``length`` item words and the ids of its items.

    An item of fewer words is one window; an item without words has none.
    """
    count = F.size("words")
    starts = F.when(count > 0, F.sequence(F.lit(1), F.greatest(count - length + 1, F.lit(1))))
    return (
        items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), F.lit(length)).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def _bit(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(64 * BITMAP_LONGS)).cast("int")


def _one_of(words: DataFrame) -> Callable[[Column], Column]:
    """A condition that holds for the words of a one-column table and, by chance, for a few others."""
    (name,) = words.columns
    bits = words.select(_bit(F.col(name)).alias("bit")).groupBy(F.shiftright("bit", 6).alias("id"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("bits"))
    whole = words.sparkSession.range(BITMAP_LONGS).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("id", "bits")))
    bitmap = whole.agg(F.transform(in_order, lambda x: x["bits"])).scalar()

    def condition(word: Column) -> Column:
        bit = _bit(word)
        return F.getbit(F.get(bitmap, F.shiftright(bit, 6)), bit.bitwiseAND(63)) == 1

    return condition


def _rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(word, windows)``: each window listed, with the word's place in it, under its word rarest in the documents."""
    in_windows = _one_of(windows.select(F.explode("window")))
    counts = (
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .where(in_windows(F.col("word")))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
    rarest = ranked.groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("least"),
        F.first("items").alias("items"),
    )
    # A window whose rarest word is in no document can't occur in one.
    return (
        rarest.where("least.count > 0")
        .groupBy("least.word")
        .agg(F.collect_list(F.struct("least.place", "window", "items")).alias("windows"))
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)`` for the documents of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. A word is hit when it lies inside an
    occurrence of a window of ``length`` consecutive item words. ``item_ids``
    are the ids, as sorted strings, of the items with a window in the document.

    A NULL or empty text has no words. Items without an id count for hits but
    are not listed. Equal rows of ``docs`` give one row; rows that share an id
    but not the text give one row each. Without items nothing is hit.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items, length).checkpoint()
    rarest = _rarest_words(docs, windows).checkpoint()
    is_rarest = _one_of(rarest.select("word"))(F.col("word"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("version"), words_of(F.col("text")).alias("words"))
    # A document's first word always stays, so that no document is lost. Where it can't match,
    # it becomes one that only this document has, so that the join deals such rows out evenly.
    places = texts.select("*", F.posexplode_outer("words").alias("at", "word")).where((F.coalesce("at", F.lit(0)) == 0) | is_rarest)
    word = F.when(is_rarest, F.col("word")).otherwise(F.concat(F.lit(" "), F.col("version").cast("string")))
    # The words around a place, as far as a window can reach.
    first = F.greatest(F.col("at") - (length - 1), F.lit(0))
    near = F.slice("words", first + 1, F.col("at") - first + length)
    place = F.struct(word.alias("word"), "at", first.alias("first"), near.alias("near")).alias("place")
    candidates = places.select("doc_id", "version", F.size("words").alias("n_words"), place)

    def occurs(window: Column) -> Column:
        start = F.col("place.at") - window["place"]
        size = F.size(window["window"])
        inside = (start >= 0) & (start + size <= F.col("n_words"))
        return inside & (F.slice("place.near", F.greatest(start - F.col("place.first"), F.lit(0)) + 1, size) == window["window"])

    def hit(window: Column) -> Column:
        start = F.col("place.at") - window["place"]
        return F.struct(start.alias("start"), (start + F.size(window["window"])).alias("end"))

    found = F.filter("windows", occurs)
    matched = candidates.join(rarest, F.col("place.word") == F.col("word"), "left").select("doc_id", "version", "n_words", "place", found.alias("found"))
    hits = matched.select(
        "doc_id",
        "version",
        "n_words",
        F.when(F.size("found") > 0, F.transform("found", hit)).alias("hits"),
        F.when(F.size("found") > 0, F.flatten(F.transform("found", lambda w: w["items"]))).alias("items"),
    )
    per_doc = hits.groupBy("doc_id", "version", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )

    def covered(so_far: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"] - F.greatest(hit["start"], so_far["end"]), F.lit(0))
        return F.struct(F.greatest(so_far["end"], hit["end"]).alias("end"), (so_far["n"] + new).alias("n"))

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return per_doc.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.aggregate("hits", none, covered, lambda total: total["n"]).cast("bigint").alias("n_hit"),
        "item_ids",
    )


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat passages of benchmark items, and of which."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
