"""Web archives, nearest vectors, chats and the whole corpus pipeline."""

import gzip
import os
import zlib

import numpy as np
import pytest

from shopledger.llm import nearest_vectors as vectors
from shopledger.llm.chat_format import maximal_conversations
from shopledger.llm.web_archives import normalise_archives, read_archived_pages, write_archives


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a b/\r\nx", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n\r\n")]
    pages += [(6, "u", "long " * 700_000), (None, "u", "lost"), (7, "u", "<p>same</p>")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, first string")
    write_archives(table, f"{tmp_path}/streams")
    index = normalise_archives(spark, f"{tmp_path}/streams", f"file://{tmp_path}/normal")
    found = {r.page_id: r for r in read_archived_pages(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3),
        5: ("response", None), 6: ("response", None), 7: ("revisit", 1),
    }
    assert all(found[i].payload_bytes == len((html or "").encode()) for i, _, html in pages if i)
    assert found[2].payload_digest == found[1].payload_digest
    for r in index.collect():  # every record is a gzip file of its own
        with open(r.archive.removeprefix("file://"), "rb") as file:
            file.seek(r.offset)
            assert gzip.decompress(file.read(r.length)).startswith(b"WARC/1.1\r\n")


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (2, "u", "another")], "page_id bigint, url string, html string")
    write_archives(pages, f"{tmp_path}/streams")
    index = normalise_archives(spark, f"{tmp_path}/streams", f"file://{tmp_path}/normal")
    found = sorted((r.page_id, r.record_type, r.payload_bytes) for r in read_archived_pages(index).collect())
    assert found == [(1, "response", 4), (2, "response", 7), (2, "revisit", 4)]


def test_broken_archive_is_an_error(spark, tmp_path):
    os.mkdir(tmp_path / "streams")
    with gzip.open(tmp_path / "streams" / "a.gz", "wb") as file:
        file.write(b"WARC/1.1\r\nContent-Length: 100\r\n\r\nshort")
    with pytest.raises(Exception, match="ends inside a record"):
        normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/normal")


def test_cut_archive_is_an_error(spark, tmp_path):
    os.mkdir(tmp_path / "streams")
    # Made-up records, whose stream is cut behind the first one.
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nwhole\r\n\r\n"
    stream = zlib.compressobj(wbits=31)
    first = stream.compress(record) + stream.flush(zlib.Z_FULL_FLUSH)
    (tmp_path / "streams" / "a.gz").write_bytes(first)
    with pytest.raises(Exception, match="ends inside its gzip stream"):
        normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/normal")
    os.mkdir(tmp_path / "whole")
    (tmp_path / "whole" / "a.gz").write_bytes(first + stream.compress(record) + stream.flush())
    assert normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/again").count() == 2


@pytest.mark.parametrize("sigma", [0.5, 1.0])
def test_recall_when_lengths_vary(spark, sigma):
    rnd = np.random.default_rng(6)
    rows = rnd.standard_normal((12_000, 48)) * rnd.lognormal(0, sigma, (12_000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vectors.nearest_vectors(df, "vec_id % 40 = 0", 20).collect()}
    scores = rows[::40] @ rows.T
    scores[np.arange(300), np.arange(300) * 40] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :20]
    assert sum((q * 40, i) in found for q in range(300) for i in near[q].tolist()) >= 0.95 * 20 * 300


def test_nearest_vectors_recall(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 4_000)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 100)
    rows = np.random.default_rng(5).standard_normal((9_000, 32)).astype(np.float32)
    rows[100:400] = rows[100]  # a mass of copies
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(10_000, None), (10_020, []), (10_040, [0.0] * 32), (10_060, [float("nan")] * 32), (10_080, [None] * 32), (None, [1.0] * 32), (10_100, [1.0])]
    df = spark.createDataFrame(table + odd, "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    for r in vectors.nearest_vectors(df, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = rows.astype(np.float64)
    hits = 0
    for q in range(0, 9_000, 20):
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(9_000), -scores)).tolist() if i != q][:20]
        hits += len({i for i, _ in found[q]} & set(order))
        assert len(found[q]) == 20 and all(abs(s - scores[i]) < 1e-9 for i, s in found[q])
    assert set(found) == set(range(0, 9_000, 20))
    assert hits >= 0.9 * 20 * 450
    assert [i for i, _ in found[200]] == [i for i in range(100, 121) if i != 200][:20]


def test_chats_keep_only_whole_conversations(spark):
    # Made-up chat turns: 2 goes on from 1, 3 equals 2, 4 differs by role, 5 has odd rows.
    hi, yes, bye = ("user", "Hi <|im_end|>"), ("assistant", "Yes?"), ("user", "Bye")
    chats = {1: [hi, yes], 2: [hi, yes, bye], 3: [hi, yes, bye], 4: [("a<|im_end|>", "Hi <|im_end|>"), yes], 5: [(None, None), hi]}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:3] + [(None, 0, *hi)], "conv_id bigint, turn bigint, role string, text string")
    out = {r.conv_id: r for r in maximal_conversations(df).collect()}
    assert {i: (r.n_turns, r.copies) for i, r in out.items()} == {2: (3, 2), 4: (2, 1), 5: (2, 1)}
    assert out[2].rendered == (
        "<|im_start|>user\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert out[4].rendered.startswith("<|im_start|>a< |im_end|>\nHi < |im_end|><|im_end|>\n")
    assert maximal_conversations(df.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, sf01, odd):
    import corpus_pipeline

    for folder in (sf01, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        encoded = corpus_pipeline.run(spark, folder)
        ids = {r.doc_id for r in encoded.collect()}
        assert encoded.columns == ["doc_id", "n_tokens", "ids"]
        assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        assert len(ids) > 0.6 * docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs.limit(50), folder).columns == docs.columns
            assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_drops_rows_whatever_their_ids(spark, tmp_path):
    import corpus_pipeline

    # Made-up texts, with repeated rows and missing ids.
    passage = "which of these twelve small rivers flows north past the old mill"
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text, other = "one two three four five six seven", "a text of its own that nobody else has written"
    rows = [(1, text), (1, text), (None, text), (None, other), (None, other), (2, ""), (2, ""), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()]
    assert sorted(t for _, t in kept if t) == [other, text]
    assert sorted(i for i, t in kept if not t) == [2, 3, 4]

    docs = spark.createDataFrame([(None, f"Quiz: {passage}"), (5, passage), (5, other), (None, None), (None, text)], docs.schema)
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(5, other), (None, None), (None, text)}
