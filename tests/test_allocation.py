"""Returned units against a queue of sold units, taken one by one."""

import random
import unicodedata
from collections import Counter, defaultdict, deque
from decimal import Decimal

from shopledger import jobs
from shopledger.plans import purchases as P
from shopledger.schemas import SALES_LINES
from shopledger.sources.tables import read_table

from .ledger_rows import ts

BLANK = "".join(chr(c) for c in range(0x3001) if chr(c).isspace() and c not in range(0x1C, 0x20))


def by_queue(lines):
    def name(text):
        return unicodedata.normalize("NFC", text).strip(BLANK).lower()

    def order(line):
        return [(value is not None, value or 0) if not isinstance(value, str) else (True, value) for value in (line.doc_no, line.unit_price, line.quantity)]

    groups = defaultdict(list)
    for line in lines:
        if None not in (line.customer, line.product, line.doc_ts, line.quantity) and line.quantity > 0:
            if line.doc_type in ("HDBB", "HDBL", "HHTL"):
                groups[name(line.customer), name(line.product)].append(line)
    out = Counter()
    for key, own in groups.items():
        sold = sorted((x for x in own if x.doc_type != "HHTL"), key=lambda x: (x.doc_ts, *map(tuple, order(x))))
        queue, arrived = deque(), 0
        for back in sorted((x for x in own if x.doc_type == "HHTL"), key=lambda x: (x.doc_ts, *map(tuple, order(x)))):
            while arrived < len(sold) and sold[arrived].doc_ts <= back.doc_ts:
                queue.append([sold[arrived], sold[arrived].quantity])
                arrived += 1
            open_ = back.quantity
            while open_ and queue:
                sale, left = queue[0]
                units = min(open_, left)
                open_ -= units
                queue[0][1] -= units
                if not queue[0][1]:
                    queue.popleft()
                out[(*key, back.doc_no, back.doc_ts, back.unit_price, sale.doc_no, sale.doc_ts, sale.unit_price, units)] += 1
            if open_:
                out[(*key, back.doc_no, back.doc_ts, back.unit_price, None, None, None, open_)] += 1
    return out


def test_equals_a_queue(spark):
    rnd = random.Random(1)
    rows = []
    for _ in range(3000):
        # Made-up lines of few customers and products, so that many returns meet many sales.
        at = ts(f"2024-03-{rnd.randrange(1, 29):02d} {rnd.randrange(3):02d}:00:00")
        customer = rnd.choice(["An", "an ", "LÊ", unicodedata.normalize("NFD", "lê"), None] + ["Busy"] * 9)
        price = rnd.choice([None, Decimal(3), Decimal(4)])
        rows.append((rnd.choice(["D1", "D2", "D3", None]), at if rnd.random() < 0.98 else None, rnd.choice(["HDBB", "HDBL", "HHTL", "HHTL", "PXK"]),
                     "e", customer, rnd.choice(["pen", "Pen", "ink"]), rnd.choice([None, Decimal(0), Decimal(-1), Decimal(1), Decimal("2.5"), Decimal(7)]), price, None))
    sales = spark.createDataFrame(rows, SALES_LINES)
    found = P.returns_allocated_to_sales(sales.repartition(5)).collect()
    assert Counter(map(tuple, found)) == by_queue(sales.collect())


def test_equals_a_queue_on_the_ledger(spark, sf01, odd):
    for tables_dir in (sf01, odd):
        found = jobs.returns_allocated_to_sales(spark, tables_dir).collect()
        assert found
        assert Counter(map(tuple, found)) == by_queue(read_table(spark, tables_dir, "sales_lines").collect())
