"""Operators that give each document a result, against plain Python versions."""

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions
from tokenizers import Tokenizer

from shopledger.llm import personal_data
from shopledger.llm.benchmark_overlap import benchmark_overlap
from shopledger.llm.byte_pair_encoding import WordEncoder, decode_ids, encode_documents, vocabulary
from shopledger.llm.hashed_words import mix, word_hashes
from shopledger.llm.quality import BUCKET_BITS, held_out, quality_score, train_quality_model
from shopledger.llm.repeated_lines import drop_repeated_lines
from shopledger.llm.shards import rendezvous_shard, shard_documents

DOCS = "doc_id bigint, text string, n_words string, document int, line string"


def docs_of(spark, rows):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_personal_data_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rnd = random.Random(3)
    for _ in range(20_000):
        text = "".join(rnd.choice("aB1123456789055..@@+- ()x%4242") for _ in range(rnd.randint(0, 60)))
        found = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.known_spans(text) == sorted(found, key=lambda s: (s[1], list(patterns).index(s[0])))


def test_personal_data_contexts(spark):
    # Made-up phone numbers; the last one lacks the usual form but stands where phone numbers do.
    numbers = ["+1 (212) 555-0101", "+1 (212) 555-0102", "+1 212 555 0103", "+44 20 5550 1234", "+49 30 5550 1234", "555-0199"]
    rows = [(i, f"Please call now {n} thanks") for i, n in enumerate(numbers)]
    rows += [(50, None), (51, ""), (52, "Page no 17 of 20"), (53, "x" * 200_000), (5, "Please call now 555-0199 thanks")]
    found = personal_data.find_personal_data(docs_of(spark, rows)).collect()
    spans = defaultdict(list)
    for r in found:
        spans[r.doc_id].append([tuple(s) for s in r.spans])
    assert len(found) == len(rows)
    assert spans[0] == [[("phone", 16, 33)]]
    assert spans[5] == [[("phone", 16, 24)]] * 2
    assert all(spans[i] == [[]] for i in (50, 51, 52, 53))
    assert personal_data.find_personal_data(docs_of(spark, [])).count() == 0


def found_identifiers(spark, texts):
    """The kinds and texts of what is found in each text."""
    found = personal_data.find_personal_data(docs_of(spark, list(enumerate(texts)))).collect()
    return [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in sorted(found, key=lambda r: r.doc_id)]


def test_personal_data_in_contact_blocks(spark):
    # Made-up numbers and addresses; the local numbers lack the usual form.
    texts = [f"Tel: +1 212 555 010{i} Fax: +1 212 555 020{i}\nMail: a{i}@example.org, b{i}@example.org" for i in range(8)]
    texts += ["Tel: +1 212 555 0101 Fax: 555-0100", "Tel: 555-0111\nFax: 555-0112", "Write to us or send a fax: 555-0113", "Room 12 Floor 3"]
    block, both, sentence, room = found_identifiers(spark, texts)[8:]
    assert block == [("phone", "+1 212 555 0101"), ("phone", "555-0100")]
    assert both == [("phone", "555-0111"), ("phone", "555-0112")]
    assert sentence == [("phone", "555-0113")]
    assert room == []


def test_personal_data_learns_from_what_it_found(spark):
    # Made-up numbers; each phrase shares ten of twelve local numbers with the one before it.
    texts = [f"Please call now +1 212 555 01{i}" for i in range(10, 50)]
    phrases = ["Please call now", "You may text me", "Or simply ring us", "Our old line was", "They also answer under"]
    texts += [f"{phrase} 555-01{i}" for k, phrase in enumerate(phrases) for i in range(10 + 2 * k, 22 + 2 * k)]
    texts += [f"{phrases[-1]} 555-0999", "We counted about 555-0000", *(f"We counted about {i}" for i in range(9))]
    found = found_identifiers(spark, texts)
    assert [text for text, spans in zip(texts, found) if not spans] == texts[-10:]
    assert found[-11] == [("phone", "555-0999")]


def test_what_follows_a_known_identifier_is_one_of_its_own():
    # Made-up address and numbers.
    text = "Mail: a@example.org, 555-0100 Tel: +1 - 212 555 0101"
    found = [(context, identifier, kind) for context, identifier, kind, _, _ in personal_data.identifiers(text, personal_data.known_spans(text))]
    assert found == [("0 mail:", "a@example.org", "email"), ("mail: @", "555-0100", None), ("@ tel:", "+1 - 212 555 0101", "phone")]


ODD_TEXTS = [
    None,
    "",
    "  \n ",
    "Hello <|endoftext|>world's  12 ΣΑΣ İx",
    "a\x1cb c\x85d 　e f",
    "x" * 3000 + " 你好 \U0001f469‍\U0001f467 é it's'll <|startoftext|><|endoftext|>",
    "​﻿\x00 ﬀ Ǆ ẞ \U0001d4b3 ½ <|endoftext|",
    "qzxjq!!a# $%^&*()",
]


def test_encoding_equals_the_library(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).limit(300)
    rows = list(enumerate(ODD_TEXTS)) + [(r.doc_id + 100, r.text) for r in docs.collect()]
    whole = Tokenizer.from_str(vocabulary())
    for r in encode_documents(docs_of(spark, rows), vocabulary()).collect():
        ids = whole.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == whole.decode(ids, skip_special_tokens=False)


def test_stored_ids_decode_to_text(spark):
    whole = Tokenizer.from_str(vocabulary())
    texts = ["Hello <|endoftext|>world's 12", "", None, "你好 é"]
    ids = [None if t is None else whole.encode(t, add_special_tokens=False).ids for t in texts]
    stored = [(i, None if x is None else np.array(x, "<u4").tobytes()) for i, x in enumerate(ids)]
    rows = spark.createDataFrame(stored, "n int, ids binary").select("n", decode_ids(vocabulary())("ids").alias("text")).collect()
    assert {r.n: r.text for r in rows} == {i: None if x is None else whole.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)}


def test_words_are_cut_only_where_no_token_reaches():
    encoder = WordEncoder(vocabulary())
    assert encoder.fragments("helloworld") == ["helloworld"]
    assert encoder.fragments("qzxjq") == ["q", "zxj", "q"]
    with pytest.raises(ValueError):
        WordEncoder(vocabulary(name="byte_bpe_50k.json"))


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{name}.parquet")) for name in ("documents", "labels"))
    score = quality_score(spark, train_quality_model(docs, labels))
    judged = docs.join(labels, "doc_id").where(held_out(docs.doc_id)).where("quality IS NOT NULL")
    rows = judged.select("quality", score("text").alias("score")).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    empty = quality_score(spark, train_quality_model(docs, labels.limit(0)))
    assert {r[0] for r in docs_of(spark, [(1, None), (2, "a b")]).select(empty("text")).collect()} == {0.5}


def test_equal_texts_have_equal_scores(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{name}.parquet")) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels)
    texts = ["spam", "spam spam", "a spam", "", None, "x, x, x", "Zu viel, zu viel!", "word " * 100_000]
    texts += [r.text for r in docs.limit(50).collect()]
    random.Random(8).shuffle(texts)

    def words(text):
        return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff\x20\x09-\x0D]+", text or "")

    def buckets(text):
        """The features of a text by itself, counted word by word."""
        found, counts = words(text), defaultdict(int)
        own = [int(word_hash(w)) for w in found]
        same = [own[i] if i == 0 or own[i] != own[i - 1] else 1 for i in range(len(own))]
        for i, word in enumerate(same):
            counts[word >> (64 - BUCKET_BITS)] += 1
            if i:
                counts[int(mix(np.array([(own[i - 1] * 3 + word) % 2**64], np.uint64))[0]) >> (64 - BUCKET_BITS)] += 1
        return counts

    def word_hash(word):
        data = np.frombuffer(word.encode(), np.uint8)
        return word_hashes(data, np.array([0, len(data)]), np.ones(256, np.uint8))[0][0]

    def expected(text):
        counts = buckets(text)
        length = max(sum(c * c for c in counts.values()) ** 0.5, 1)
        return 1 / (1 + np.exp(-model.bias - sum(model.weights[b] * c for b, c in counts.items()) / length))

    score = quality_score(spark, model)
    for order in (texts + texts[:9], (texts + texts[:9])[::-1]):
        found = docs_of(spark, list(enumerate(order))).coalesce(1).select("text", score("text").alias("score")).collect()
        assert all(r.score == pytest.approx(expected(r.text), abs=1e-9) for r in found)
    assert spark.range(1).select(held_out(functions.lit(None))).first()[0] is True


def test_repeated_lines(spark, sf01):
    line = "All rights are reserved here"
    rows = [(i, f"{line}\nown {i}\n\t{line.upper()} ") for i in range(4)]
    rows += [(9, None), (10, ""), (11, "short\nshort"), (12, "short"), (13, "short"), (14, "a\n" * 5000 + line)]
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    rows += [(r.doc_id + 100, r.text) for r in docs.collect()]
    places = defaultdict(set)

    def key(text):
        return lower(text.strip(" \t\n\x0b\x0c\r"))

    for doc_id, text in rows:
        for one in (text or "").split("\n"):
            places[key(one)].add(doc_id)
    for r in drop_repeated_lines(docs_of(spark, rows)).collect():
        lines = (dict(rows)[r.document.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(places[key(x)]) < 3 or max(places[key(x)]) == r.document.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    nameless = drop_repeated_lines(docs_of(spark, [(None, line)] * 5)).collect()
    assert [r.n_dropped for r in nameless] == [0] * 5
    assert drop_repeated_lines(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("longs", [1 << 15, 1])
def test_benchmark_overlap(spark, monkeypatch, longs):
    from shopledger.llm import benchmark_overlap as module

    monkeypatch.setattr(module, "BITMAP_LONGS", longs)  # with 64 bits, most other words pass too
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([0, 3, 10, 25])))) for i in range(12)] + [(3, "W1, w2!"), (None, "w5 w5 w5"), (20, None)]
    docs = [(i, " ".join(rnd.choices(words, k=50) + (items[i % 12][1].upper().split() if i % 3 else []) + ["end"])) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "w5 w5 w5 w5"), (53, items[3][1] + " . " + items[3][1]), (54, "w1 W2"), (55, "w7 " * 100_000 + items[3][1])]
    windows = defaultdict(set)
    for item, text in items:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        for k in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[k : k + 10])] |= {str(item)} if item is not None else set()
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for r in benchmark_overlap(docs_of(spark, docs), table).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(dict(docs)[r.doc_id]))
        hit, ids = set(), set()
        for window, own in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= own
        assert (r.n_words, r.n_hit, r.item_ids) == (len(found), len(hit), sorted(ids))
    assert {r.n_hit for r in benchmark_overlap(docs_of(spark, docs), table.limit(0)).collect()} == {0}
    assert benchmark_overlap(docs_of(spark, []), table).count() == 0


def test_shards(spark):
    rows = [(i, "text" * (i % 5)) for i in range(4000)] + [(None, None), (7, "again"), (7, "again")]
    out = shard_documents(docs_of(spark, rows), (1.0, 1.0, 2.0)).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert len(out) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(len(slots[2]) / len(rows) - 0.5) < 0.05
    with pytest.raises(ValueError):
        rendezvous_shard(functions.col("doc_id"), ())


def test_base32_digest(spark):
    from shopledger.llm.web_archives import sha1_base32

    for text in ("", "a", "é" * 50):
        row = spark.createDataFrame([(text,)], "t string").select(sha1_base32("t").alias("d")).first()
        assert row.d == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
