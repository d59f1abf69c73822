"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest

from shopledger.llm import hard_negatives as module
from shopledger.llm.hard_negatives import PackedTree, hard_negatives

VECTORS = "vec_id bigint, embedding array<float>, label int, score string, rank int, ids int"


def vectors_of(spark, rows):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], VECTORS)


def expected(rows, is_anchor, positives=5, negatives=3, window=(50, 95)):
    usable = [(i, [math.floor(256 * float(x)) for x in v], label) for i, v, label in rows]
    out = set()
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in usable if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, own in scored if own != label and window[0] * -p <= 100 * -s <= window[1] * -p]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)}
    return out


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 300)
    monkeypatch.setattr(module, "QUERY_ROWS", 20)
    monkeypatch.setattr(module, "LEAF_ROWS", 16)
    rnd = np.random.default_rng(1)
    for dimensions in (1, 2, 12):
        matrix = rnd.standard_normal((900, dimensions)).astype(np.float32)
        matrix[100:400] = matrix[100] + 0.01 * matrix[100:400]  # a group of near copies
        matrix[400:600] = matrix[100]  # and one of exact copies
        matrix[600:620] = 0
        rows = [(i, v.tolist(), int(i * 7 % 3)) for i, v in enumerate(matrix)]
        # With one more dimension, these are compared with each other alone.
        rows += [(i, [1.0] * dimensions + [float(i % 3)], i % 2) for i in range(1000, 1030)]
        odd = [(2000, None, 1), (2020, [], 1), (2040, [float("nan")] * dimensions, 1), (2060, [float("inf")] * dimensions, 1)]
        odd += [(2080, [None] * dimensions, 1), (None, [1.0] * dimensions, 1), (2100, [1.0] * dimensions, None), rows[0], rows[20]]
        found = hard_negatives(vectors_of(spark, rows + odd), "vec_id % 20 = 0")
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        found = [tuple(r) for r in found.collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows, lambda i: i % 20 == 0)


def test_small_tables(spark):
    assert hard_negatives(vectors_of(spark, []), "true").count() == 0
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.8, 0.0], 2)]
    assert {tuple(r) for r in hard_negatives(vectors_of(spark, rows), "vec_id = 1").collect()} == {(1, 2, 1, 3, 65536, 52224)}
    assert hard_negatives(vectors_of(spark, rows[:2]), "true").count() == 0
    with pytest.raises(Exception, match="too long"):
        hard_negatives(vectors_of(spark, [(1, [1e12], 1), (2, [1e12], 1)]), "true").collect()


def test_boxes_bound_their_rows():
    rows = np.random.default_rng(2).integers(-50, 50, (5000, 6)).astype(float)
    tree = PackedTree.of(rows)
    assert sorted(tree.order) == list(range(5000))
    queries = rows[:40]
    least, greatest = tree.score_bounds(queries)
    scores = queries @ rows.T
    for box in range(tree.leaves):
        inside = tree.order[tree.first[box] : tree.last[box]]
        assert (least[:, box] <= scores[:, inside].min(1)).all() and (greatest[:, box] >= scores[:, inside].max(1)).all()
    for box in range(tree.leaves, len(tree.low)):
        children = slice(tree.first[box], tree.last[box])
        assert (least[:, box] <= least[:, children].min(1)).all() and (greatest[:, box] >= greatest[:, children].max(1)).all()
