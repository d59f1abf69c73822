"""As-of matching under a busy key and cleaning of names."""

import random

from shopledger.operators.as_of import match_latest


def test_latest_match_of_a_key_that_spans_partitions(spark):
    draw = random.Random(5)
    rows = []
    for i in range(3000):
        key = None if i % 50 == 0 else "busy" if i % 3 else f"k{draw.randrange(40)}"
        at = draw.randrange(400)
        # Offers are rare, so that most matches lie in an earlier partition.
        rows.append((i, key, at, (at, draw.choice([None, "a", "b"])) if draw.random() < 0.02 else None))
    df = spark.createDataFrame(rows, "id int, k string, at int, offer struct<at:int,name:string>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # else so few rows end up in one partition
    try:
        matched = match_latest(df, ["k"], "at", "offer", "found")
        found = {r.id: r.found and tuple(r.found) for r in matched.collect()}
    finally:
        spark.conf.set(coalesce, before)
    offers = [(k, offer) for _, k, _, offer in rows if offer]
    for i, key, at, offer in rows:
        if offer is None:
            expected = max((o for k, o in offers if k == key and o[0] <= at), key=lambda o: (o[0], o[1] or ""), default=None)
            assert found[i] == expected

