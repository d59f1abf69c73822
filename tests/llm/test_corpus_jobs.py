"""The text jobs over whole tables, digests included, against plain Python versions.

All texts, contacts and pages are made up for the tests.
"""

import base64
import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopledger.llm.benchmark_overlap import documents_with_benchmark_passages
from shopledger.llm.byte_pair_encoding import encoded_documents, vocabulary
from shopledger.llm.near_duplicates import near_duplicate_documents
from shopledger.llm.nearest_vectors import neighbours_of_sampled_vectors
from shopledger.llm.personal_data import documents_with_personal_data, known_spans
from shopledger.llm.quality import documents_by_quality
from shopledger.llm.repeated_lines import documents_without_repeated_lines
from shopledger.llm.shards import documents_in_shards
from shopledger.llm.web_archives import pages_through_archives

from .test_near_duplicates import expected as expected_components
from .test_texts import lower

CONTACTS = ["write to an.le@example.com", "server 10.0.0.255 or 300.1.1.1", "card 4111 1111 1111 1111", "call +84 (24) 555-0100 now", "+1 2"]
NOTICE = "Every word on this page may be copied freely"


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables, and their rows by id."""
    rnd = random.Random(11)
    words = [f"wort{i}" for i in range(300)] + ["Äpfel", "trà", "UPPER", "12"]
    items = {f"item-{i}": " ".join(rnd.choices(words, k=rnd.choice([4, 10, 30]))) for i in range(20)} | {"empty": "", "none": None}
    texts = []
    for i in range(240):
        parts = [" ".join(rnd.choices(words, k=rnd.randint(1, 80))) for _ in range(3)]
        parts += [rnd.choice(CONTACTS)] if i % 3 == 0 else []
        parts += [(items[f"item-{i % 20}"]).upper()] if i % 4 == 0 else []
        parts += [f"\t{NOTICE} " if i % 2 else NOTICE.upper()] if i % 5 == 0 else []
        texts.append("\n".join(parts))
    texts += texts[:30] + [t + " one more" for t in texts[30:60]]
    texts += [None, "", " \n\n", NOTICE, "\U0001f469‍\U0001f467 é́ an@b.c", "lang " * 60_000 + CONTACTS[0]]
    rnd.shuffle(texts)
    docs = dict(enumerate(texts, 1))
    labels = [(i, None if i % 7 == 0 else int("UPPER" in (t or "")), 0) for i, t in docs.items() if i % 2]
    pages = {i: rnd.choice([None, "", "<p>é</p>", f"<p>{i}</p>" * 50, "<b>same</b>" * 400]) for i in range(1, 120)}
    vectors = {i: np.random.default_rng(i % 150).standard_normal(8).tolist() for i in range(200)}

    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(i, t, "de", "web", len(t or "")) for i, t in docs.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "benchmark": (list(items.items()), "item_id string, text string"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "pages": ([(i, f"http://example.com/{i}", h) for i, h in pages.items()], "page_id bigint, url string, html string"),
        "embeddings": (list(vectors.items()), "vec_id bigint, embedding array<double>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs, items, pages, vectors


def rows_by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data(spark, corpus):
    folder, docs, *_ = corpus
    found = rows_by_id(documents_with_personal_data(spark, folder))
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        known = known_spans(text or "")
        listed = [":".join(map(str, span)) for span in known]
        assert [found[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in known) for k in ("email", "ip", "card", "phone")]
        assert found[i].base_sha256 == sha256(",".join(listed))
        assert set(listed) <= set(found[i].spans.split(","))
    assert sum(r.n_card for r in found.values()) and sum(r.n_ip for r in found.values())


def test_encoded_documents(spark, corpus):
    folder, docs, *_ = corpus
    found = rows_by_id(encoded_documents(spark, folder))
    whole = Tokenizer.from_str(vocabulary())
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        assert tuple(found[i])[:4] == (i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))


def test_documents_by_quality(spark, corpus):
    folder, docs, *_ = corpus
    found = rows_by_id(documents_by_quality(spark, folder))
    assert found.keys() == docs.keys()
    of_text = defaultdict(set)
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        of_text[docs[i]].add(r.score)
    assert all(len(scores) == 1 for scores in of_text.values())


def test_documents_with_benchmark_passages(spark, corpus):
    folder, docs, items, *_ = corpus

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in items.items():
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    found = rows_by_id(documents_with_benchmark_passages(spark, folder))
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        own, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (window := tuple(own[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    ids |= windows[window]
        assert tuple(found[i])[:6] == (i, len(own), len(hit), len(ids), sha256(",".join(sorted(ids))), bool(hit))
    assert 0 < sum(r.contaminated for r in found.values()) < len(docs)


def test_near_duplicate_documents(spark, corpus):
    folder, docs, *_ = corpus
    found = {r.doc_id: tuple(r)[1:4] for r in near_duplicate_documents(spark, folder).collect()}
    assert found == expected_components(list(docs.items()), 4)
    assert sum(not kept for *_, kept in found.values()) >= 50


def test_documents_without_repeated_lines(spark, corpus):
    folder, docs, *_ = corpus

    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = rows_by_id(documents_without_repeated_lines(spark, folder))
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert tuple(found[i])[:4] == (i, len(lines), len(lines) - len(kept), sha256("\n".join(kept)))


def test_documents_in_shards(spark, corpus):
    folder, docs, *_ = corpus
    found = rows_by_id(documents_in_shards(spark, folder))
    assert found.keys() == docs.keys()
    slots = defaultdict(list)
    for i, r in found.items():
        data = (docs[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert slots.keys() == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pages_through_archives(spark, corpus):
    folder, _, _, pages, _ = corpus
    first = {}
    for i, html in sorted(pages.items()):
        first.setdefault(html or "", i)
    found = rows_by_id(pages_through_archives(spark, folder), "page_id")
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        payload, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if origin == i else ("revisit", origin)
        assert tuple(found[i])[:5] == (i, len(payload), digest, *kind)


def test_neighbours_of_sampled_vectors(spark, corpus):
    """Vectors 150 to 199 are copies of the first 50, so equal scores occur."""
    folder, *_, vectors = corpus
    found = defaultdict(list)
    for r in neighbours_of_sampled_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, pytest.approx(r.score, abs=1e-12)))
    assert found.keys() == set(range(0, 200, 20))
    rows = np.array([vectors[i] for i in range(200)])
    for query, near in found.items():
        scores = np.array([float(np.dot(v, rows[query])) for v in rows])
        order = [i for i in np.lexsort((np.arange(200), -scores)).tolist() if i != query][:20]
        assert near == [(n, i, scores[i]) for n, i in enumerate(order, 1)]
