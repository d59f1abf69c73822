"""Global and per-document numbering without single-task windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.operators.paging import number_rows, page_rows


def test_number_rows_matches_window(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([None, "a", "b", "c", "d"]), rnd.choice([None, 1, 2, 3]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_first(), F.col("id").asc()]
    ours = {r.id: (r.row_num, r.n) for r in number_rows(df, order, "row_num", total_as="n").collect()}
    ref = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert {i: v[0] for i, v in ours.items()} == ref
    assert {v[1] for v in ours.values()} == {3000}


def test_number_rows_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, [F.col("k")]).count() == 0


def test_pages_concatenate_to_the_whole(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(31)], "g int, id int")
    order = [F.col("g").desc(), F.col("id").asc()]
    pages = []
    for p in range(1, 5):
        pages += [(r.id, r.row_num) for r in page_rows(df, order, p, 10).collect()]
    whole = [(r.id, r.rn) for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).orderBy("rn").collect()]
    assert pages == whole


def test_number_within_matches_window_with_a_hot_parent(spark):
    from shopledger.operators.paging import number_within

    rnd = random.Random(3)
    ids = rnd.sample(range(10_000), 4000)
    # One made-up hot document holds half the lines; NULL is a parent too.
    data = [(None if i % 11 == 0 else ("HOT" if i % 2 else f"D{i % 37}"), line_id) for i, line_id in enumerate(ids)]
    df = spark.createDataFrame(data, "doc string, line_id bigint").repartition(9)
    ours = {r.line_id: r.n for r in number_within(df, "doc", "line_id", "n", bucket_width=64).collect()}
    ref = {
        r.line_id: r.n
        for r in df.withColumn("n", F.row_number().over(Window.partitionBy("doc").orderBy("line_id"))).collect()
    }
    assert ours == ref


def test_rank_within_matches_window_with_a_hot_parent(spark):
    from shopledger.operators.paging import rank_within

    rnd = random.Random(5)
    data = [(None if i % 13 == 0 else ("hot" if i % 3 else f"e{i % 5}"), rnd.choice([None, 1, 2, 3, 4]), i) for i in range(2500)]
    df = spark.createDataFrame(data, "emp string, v int, id int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = {r.id: r.rn for r in rank_within(df, ["emp"], order, "rn").collect()}
    ref = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("emp").orderBy(*order))).collect()}
    assert ours == ref


def test_page_flags_for_report_sizes_around_page_edges(spark):
    from shopledger.operators.paging import assign_pages, with_page_flags

    for n in (0, 10, 11, 15, 16, 30):
        # Ties on the measure straddle the page edges; the key breaks them.
        df = spark.createDataFrame([(i // 3, f"k{i:02d}") for i in range(n)], "m int, k string")
        order = [F.col("m").desc(), F.col("k").asc()]
        numbered = number_rows(df, order, "row_num", total_as="_n")
        paged = with_page_flags(assign_pages(numbered, 15), 15, total_col="_n").collect()
        pages = -(-n // 15)
        assert len(paged) == n
        for r in paged:
            assert r.page == (r.row_num - 1) // 15 + 1 and r.page_count == pages
            assert r.has_prev == (r.page > 1) and r.has_next == (r.page < pages)
        for p in (None, 0, -1, 1, 2, pages + 1):
            got = [r.k for r in page_rows(df, order, p, 15).orderBy("row_num").collect()]
            start = 0 if p is None else (p - 1) * 15
            want = sorted((r for r in df.collect()), key=lambda r: (-r.m, r.k))
            expected = [] if p is not None and p < 1 else [r.k for r in want[start : start + 15]]
            assert got == expected, f"n={n} page={p}"


def test_number_within_keeps_rows_without_an_id(spark):
    from shopledger.operators.paging import number_within

    df = spark.createDataFrame([("D", 5), ("D", None), ("D", 2), (None, None)], "doc string, line_id bigint")
    out = number_within(df, "doc", "line_id", "n").collect()
    assert len(out) == 4
    assert sorted((r.doc or "", r.line_id if r.line_id is not None else -1, r.n) for r in out) == [
        ("", -1, 1),
        ("D", -1, 1),
        ("D", 2, 2),
        ("D", 5, 3),
    ]
