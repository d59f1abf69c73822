"""Personal data in texts: fixed patterns, and contexts learnt from what they find.

Addresses, cards and phone numbers in their usual form are found by patterns.
Their surroundings then teach where others stand: what comes before an identifier
is a context, as is its last word alone, and contexts that mostly precede known identifiers of one kind
label the unknown ones that follow them. Those teach further contexts in turn.
Contexts and identifiers score each other on a graph that holds every pair of
them in the corpus once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.tables import ensure_checkpoint_dir, table_path

KINDS = ("email", "ip", "card", "phone")
CONTEXT_WORDS = 2
#: Stand in contexts for the start of the text and for an identifier; plain words have no digit or ``@``.
TEXT_START, IDENTIFIER = "0", "@"
#: Turns of scoring, and what a context needs before its identifiers are believed.
TURNS, MIN_SCORE, MIN_KNOWN = 3, 0.8, 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TELLING = re.compile("[0-9@]")
_WORD = re.compile(r"\S+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searched from the ``@``, so that long runs of letters without one cost nothing."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            end = domain.end()


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or "0") <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of identifiers in their usual form, by start and then kind."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if 12 <= m.end() - m.start() and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def identifiers(text: str, known: list[Span]) -> Iterator[tuple[str, str, str | None, int, int]]:
    """``(context, identifier, kind or None, start, end)`` of what may identify someone.

    An identifier is a known span, or a run of other words with a digit or ``@``
    in each, without the punctuation around it. Its context is what stands before
    it: words, and marks for an earlier identifier and for the start of the text.
    """
    if not _TELLING.search(text):
        return
    before = deque([TEXT_START], CONTEXT_WORDS)
    run: list[re.Match[str]] = []
    kind, until, at = None, 0, 0

    def closed() -> Iterator[tuple[str, str, str | None, int, int]]:
        start, end = run[0].start(), run[-1].end()
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if start < end:
            yield " ".join(before).lower(), text[start:end].lower(), kind, start, end
            before.append(IDENTIFIER)

    for word in _WORD.finditer(text):
        if run and word.start() < until:  # inside the known span that the run began with
            run.append(word)
            continue
        telling = _TELLING.search(word[0])
        while at < len(known) and known[at][2] <= word.start():
            at += 1
        of_known = at < len(known) and known[at][1] < word.end()
        if run and (not telling or of_known or kind):
            yield from closed()
            run = []
        if not telling:
            before.append(word[0])
            continue
        if not run:
            kind, until = (known[at][0], known[at][2]) if of_known else (None, 0)
        run.append(word)
    if run:
        yield from closed()


def patterns(context: str | Column) -> Column:
    """The contexts that an identifier can be known by: all of ``context``, and the last part of it alone."""
    return F.array_distinct(F.array(context, F.substring_index(context, " ", -1)))


_SPAN = "struct<kind:string,start:int,end:int>"
_IDENTIFIER = "struct<context:string,identifier:string,kind:string,start:int,end:int>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ("context", "identifier", "kind", "start", "end")
    types = (pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32())
    for batch in batches:
        known, others = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = known_spans(text)
            known.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            others.append([dict(zip(names, i)) for i in identifiers(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(known, spans_type), pa.array(others, pa.list_(pa.struct(list(zip(names, types)))))],
            ["doc_id", "known", "identifiers"],
        )


def _scores(pairs: DataFrame) -> DataFrame:
    """``(context, label, score)`` of the contexts with enough known identifiers of a kind."""
    telling = pairs.where("kind IS NOT NULL").groupBy("context", "size", F.col("kind").alias("label")).agg(F.count(F.lit(1)).alias("known"))
    telling = telling.where(F.col("known") >= MIN_KNOWN).checkpoint()
    scores = telling.withColumn("score", F.col("known") / F.col("size"))
    unknown = pairs.where("kind IS NULL").select("context", "identifier")
    for _ in range(TURNS - 1):
        believed = unknown.join(scores, "context").groupBy("identifier", "label").agg(F.max("score").alias("belief"))
        gained = unknown.join(believed, "identifier").groupBy("context", "label").agg(F.sum("belief").alias("gained"))
        scores = telling.join(gained, ["context", "label"], "left").withColumn(
            "score", (F.col("known") + F.coalesce("gained", F.lit(0.0)) * F.col("known") / F.col("size")) / F.col("size")
        )
    return scores.select("context", "label", "score")


def trusted_contexts(found: DataFrame) -> DataFrame:
    """``(context, label, score)``: contexts that tell the kind of the identifiers after them.

    ``found`` has one row per ``context``, ``identifier`` and ``kind`` (NULL if
    unknown). A known identifier scores 1 for its kind; an unknown one scores as
    the best of its contexts. A context scores the mean of its identifiers. What
    follows a trusted context is known from then on, in all its contexts, and can
    make further ones trusted; this goes on until none is added. Every step joins
    distinct pairs, and nothing but the pairs grows with the corpus.
    """
    pairs = found.groupBy("context", "identifier").agg(F.max("kind").alias("kind")).checkpoint()
    # Contexts of fewer identifiers can't have enough known ones.
    sizes = pairs.groupBy("context").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= MIN_KNOWN)
    pairs = pairs.join(sizes, "context").checkpoint()
    best = F.max(F.struct("score", "label")).alias("best")
    trusted = None
    while True:
        added = _scores(pairs).where(F.col("score") >= MIN_SCORE)
        if trusted is not None:
            added = added.join(trusted, "context", "left_anti")
        added = added.groupBy("context").agg(best).select("context", "best.label", "best.score").checkpoint()
        if added.isEmpty():
            return added if trusted is None else trusted
        trusted = added if trusted is None else trusted.union(added).checkpoint()
        believed = pairs.where("kind IS NULL").join(added, "context").groupBy("identifier").agg(best)
        pairs = pairs.join(believed, "identifier", "left").select(
            "context", "identifier", F.coalesce("kind", "best.label").alias("kind"), "size"
        ).checkpoint()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, spans)`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both
    results are arrays of ``(kind, start, end)`` in code points, by start and
    then kind: ``known`` has the identifiers in their usual form, ``spans`` also
    those that their context gives away. A NULL or empty text has none. Every
    row has its own result, whatever ids repeat.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = texts.mapInArrow(_scan, f"doc_id bigint, known array<{_SPAN}>, identifiers array<{_IDENTIFIER}>")
    scanned = scanned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = scanned.select("row", F.inline("identifiers")).withColumn("context", F.explode(patterns("context")))
    labelled = (
        found.where("kind IS NULL")
        .join(trusted_contexts(found.select("context", "identifier", "kind")), "context")
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("score", "label"))["label"].alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("learnt"))
    )

    def earlier(a: Column, b: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        one, two = (F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"]) for s in (a, b))
        return F.when(one < two, -1).when(one > two, 1).otherwise(0)

    spans = F.when(F.col("learnt").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "learnt"), earlier))
    return scanned.join(labelled, "row", "left").select("doc_id", "known", spans.alias("spans"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of known identifiers by kind, and where all identifiers are."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
