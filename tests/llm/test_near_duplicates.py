"""Near duplicates against a comparison of all pairs."""

import os
import random
import re

from shopledger.llm.near_duplicates import near_duplicates

ROWS = "doc_id bigint, text string, kept string, family int"


def expected(rows, words, percent=80):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [tuple(found[i : i + words]) for i in range(len(found) - words + 1)] or ([tuple(found)] if found else [])
        sets[doc_id] = set(grams)
    label = {doc_id: doc_id for doc_id in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(words, changes, rnd):
    words = list(words)
    for place in rnd.sample(range(len(words)), changes):
        words[place] = f"new{rnd.random()}"
    return " ".join(words)


def test_copies_chains_and_odd_rows(spark):
    rnd = random.Random(1)
    base = [f"w{rnd.randrange(500)}" for _ in range(120)]
    texts = [edited(base, k % 7, rnd) for k in range(60)]  # made-up copies with up to six changed words
    texts += ["", None, " \t\n", "one", "ONE", "one two", "É two three", "é two three", " ".join(base) * 300, texts[3].upper()]
    texts += [" ".join(f"u{i}-{k}" for k in range(30)) for i in range(20)]
    rows = list(enumerate(texts, 100))
    for words in (4, 5):
        df = near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS), words)
        assert result(df) == expected(rows, words)


def test_large_family_is_split_over_blocks(spark, monkeypatch):
    from shopledger.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 2_000)
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, edited(base, rnd.randrange(8), rnd)) for i in range(150)]
    assert result(near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS))) == expected(rows, 5)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], ROWS)).collect() == []
    out = near_duplicates(spark.createDataFrame([(None, "a b c", "x", 1), (1, "a b c", "x", 1), (None, None, "x", 1)], ROWS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out) == [(0, 0, True), (0, 0, True), (1, 1, True)]


def test_sample_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").where("doc_id < 400").collect()]
    assert result(near_duplicates(docs.where("doc_id < 400"), 4)) == expected(rows, 4)


def test_pages_that_share_a_template(spark):
    # Made-up pages: three in four words come from one template, so all resemble each other but few are near duplicates.
    rnd = random.Random(3)
    template = [f"t{i}" for i in range(150)]
    rows = [(i, " ".join(template + [f"own{i}-{k}" for k in range(50 - i % 3)])) for i in range(400)]
    rows += [(400 + i, edited(rows[i * 7][1].split(), 2, rnd)) for i in range(50)]
    found = result(near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)))
    assert found == expected(rows, 5)
    assert sum(kept for _, _, kept in found.values()) == 400
