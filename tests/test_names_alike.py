"""Similar names against a comparison of all pairs."""

import random

from shopledger.plans.alike import customer_names_alike, pairs_to_compare, similar_names
from shopledger.schemas import SALES_LINES


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_all_pairs(spark):
    rnd = random.Random(1)
    names = {"a", "b", "ab", "ba", "abc", "aaaaaaaaaaaa", "aaaaaaaaaaaaaa", "x" * 300, "x" * 299 + "y"}
    for size in (1, 2, 4, 7, 8, 9, 10, 11, 12, 20, 40):
        for _ in range(8):
            name = "".join(rnd.choices("ab c", k=size))
            for _ in range(5):  # made-up typing errors
                names.add(name)
                at = rnd.randrange(len(name) + 1)
                name = name[:at] + rnd.choice(["", "a", "z"]) + name[at + rnd.randrange(2) :]
    names = sorted(names - {""})
    found = {tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    pairs = {(a, b, distance(a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2}
    assert found == {p for p in pairs if p[2] <= 2}


def test_accents_and_spellings(spark):
    customers = ["Đỗ Lê", "đỗ lê ", "do le", "Đo Lê", "Trần An", "Trần Ân", "tran bn", None, " ", "Công ty Minh Long", "Cong ty Minh Lonh"]
    rows = [(None, None, None, None, c, None, None, None, None) for c in customers]
    found = {tuple(r) for r in customer_names_alike(spark.createDataFrame(rows, SALES_LINES)).collect()}
    assert found == {
        ("do le", "đo lê", 0, 1, 1), ("do le", "đỗ lê", 0, 1, 2), ("đo lê", "đỗ lê", 0, 1, 2),
        ("trần an", "trần ân", 0, 1, 1), ("tran bn", "trần an", 1, 1, 1), ("tran bn", "trần ân", 1, 1, 1),
        ("cong ty minh lonh", "công ty minh long", 1, 1, 1),
    }


def test_few_names_are_compared_when_many_hold_the_same_numbers(spark):
    rnd = random.Random(2)
    shops = ["".join(rnd.choices("abcdefghijklmnop", k=12)) for _ in range(60)]  # made-up names
    names = sorted({f"{shop} {rnd.randrange(10**6):06d}" for shop in shops for _ in range(50)})
    assert pairs_to_compare(spark.createDataFrame(list(enumerate(names)), "id long, name string")).count() < 3 * len(names)
