"""Customers entered twice: pairs of names that differ only by accents or typing errors.

Comparing all names with each other takes too long, so names are only compared when
they have something in common that similar names must share: what is left after
deleting up to two characters. Few other names share that, so the work grows with the
names and not with their pairs. A very long name leaves too many such texts; of these,
two names share rare triples of characters: one typing error changes three triples at
most, so of two names two errors apart, each has one of the other's among its seven rarest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.text import clean_name, without_accents
from shopledger.operators.spread import parts_for
from shopledger.sources.tables import ensure_checkpoint_dir

ERRORS = 2
GRAM = 3
RAREST = ERRORS * GRAM + 1
#: Names from this length on are met by their triples; they have far more than two errors can change.
LONG = 48


def _rare_triples(names: DataFrame) -> DataFrame:
    """``(id, key, place)``: the rarest triples of every long name; the second of two equal ones is another triple."""
    place = F.explode(F.sequence(F.lit(1), F.char_length("name") - GRAM + 1)).alias("place")
    triples = names.where(F.char_length("name") >= LONG).select("id", "name", place).withColumn("triple", F.expr(f"substring(name, place, {GRAM})"))
    occurrence = F.row_number().over(Window.partitionBy("id", "triple").orderBy("place"))
    triples = triples.withColumn("key", F.concat(F.col("triple"), occurrence.cast("string")))
    counts = triples.groupBy("key").agg(F.count(F.lit(1)).alias("names"))
    by_rarity = F.row_number().over(Window.partitionBy("id").orderBy("names", "key"))
    return triples.join(counts, "key").withColumn("n", by_rarity).where(F.col("n") <= RAREST).select("id", F.xxhash64("key").alias("key"), "place")


def _shortened(names: DataFrame) -> DataFrame:
    """``(id, key, place)``: hashes of the other names with up to two characters deleted; places after the end delete nothing."""
    left = "concat(substring(name, 1, i - 1), substring(name, i + 1, j - i - 1), substring(name, j + 1))"
    size = "char_length(name)"
    keys = f"flatten(transform(sequence(1, {size} + 1), i -> transform(sequence(i + 1, {size} + 2), j -> xxhash64({left}))))"
    short = names.where(F.char_length("name") < LONG + ERRORS)
    return short.select("id", F.explode(F.array_distinct(F.expr(keys))).alias("key"), F.lit(0).alias("place"))


def pairs_to_compare(names: DataFrame) -> DataFrame:
    """``(a, b)``: ids of the names that have a key in common, from ``(id, name)``. Equal hashes of different texts only add pairs."""
    size = F.least(F.char_length("name"), F.lit(LONG + ERRORS)).cast("long")
    parts = parts_for(int(names.agg(F.sum((size + 1) * (size + 2) / 2)).first()[0] or 0))
    names = names.repartition(parts, "id")
    keys = _rare_triples(names).unionByName(_shortened(names)).repartition(parts, "key")
    a, b = (keys.select("key", F.col("id").alias(side), F.col("place").alias(f"{side}_place")) for side in ("a", "b"))
    near = F.abs(F.col("a_place") - F.col("b_place")) <= ERRORS
    return a.join(b, "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """``(a, b, distance)`` of the distinct, non-empty texts in column ``name`` that are one or two edits apart, ``a`` before ``b``."""
    ensure_checkpoint_dir(names.sparkSession)
    names = names.select("name", F.monotonically_increasing_id().alias("id")).checkpoint()
    met = pairs_to_compare(names).toDF("a_id", "b_id")
    for side in ("a", "b"):
        met = met.join(names.select(F.col("id").alias(f"{side}_id"), F.col("name").alias(side)), f"{side}_id")
    near = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.levenshtein("a", "b", ERRORS).alias("distance"))
    return near.where("distance >= 0")


def customer_names_alike(sales: DataFrame) -> DataFrame:
    """Pairs of customer names whose forms without accents are at most two edits apart.

    Names are taken in NFC, without outer white space and lower-cased. ``name_a``
    comes first by code points; ``distance`` is 0 if the names differ in accents
    alone. ``lines_a`` and ``lines_b`` count the ledger lines of all spellings.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    stored = sales.where("customer IS NOT NULL").groupBy("customer").agg(F.count(F.lit(1)).alias("lines"))
    named = stored.withColumn("name", F.lower(clean_name(F.col("customer")))).where("name <> ''")
    named = named.groupBy("name").agg(F.sum("lines").alias("lines")).withColumn("plain", without_accents(F.col("name"))).checkpoint()
    plain = named.select(F.col("plain").alias("name")).distinct()
    same = plain.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("distance"))
    pairs = similar_names(plain.where("name <> ''")).unionByName(same)
    one, other = (named.select(F.col("plain").alias(side), F.struct("name", "lines").alias(f"{side}_name")) for side in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b").where("distance > 0 OR a_name.name < b_name.name")
    first, second = F.least("a_name", "b_name"), F.greatest("a_name", "b_name")
    return both.select(
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        F.col("distance").cast("int").alias("distance"),
        first["lines"].alias("lines_a"),
        second["lines"].alias("lines_b"),
    )
