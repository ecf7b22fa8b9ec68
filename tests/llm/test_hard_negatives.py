"""Hard negatives against sorted lists of all products, with vectors made up for the tests."""

import math
import random

import numpy as np

from marketlens.llm.hard_negatives import bit_planes, hard_negatives, table_scores

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank string"


def _expected(rows, step):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows}
    found = []

    def ranked(anchor, same):
        label, vector = whole[anchor]
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, (other, v) in whole.items() if i != anchor and (other == label) == same]
        return [(-s, i) for s, i in sorted(scores)]

    for anchor in (i for i in whole if i % step == 0):
        for most, positive in ranked(anchor, True)[:5]:
            near = [(s, i) for s, i in ranked(anchor, False) if 80 * most <= 100 * s <= 100 * most][:5]
            found += [(anchor, positive, k + 1, i, most, s) for k, (s, i) in enumerate(near)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [round(pick.gauss(0.3, 0.4), 1) for _ in range(pick.choice([3, 9, 9]))], pick.randrange(3)) for i in range(150)]
    rows += [(200 + i, [0.5] * 9, i % 2) for i in range(40)]  # equal scores
    odd = [(300, None, 1), (301, [0.1], None), (None, [0.1], 1), (302, [None, 0.1], 1), (303, [float("nan")], 1), (304, [float("inf")], 1), rows[0]]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(table, anchor_step=10).collect())
    assert got == _expected(rows, 10)
    assert hard_negatives(table.limit(0)).count() == 0


def test_table_scores_are_exact():
    pick = np.random.default_rng(4)
    for largest in (1, 200, 10**6):
        anchors, others = pick.integers(-largest, largest + 1, (5, 13)), pick.integers(-largest, largest + 1, (700, 13))
        assert (table_scores(anchors, *bit_planes(others)) == anchors @ others.T).all()
