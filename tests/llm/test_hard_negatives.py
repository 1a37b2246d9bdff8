"""Hard negatives against a comparison of all pairs in plain Python."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickframe.llm import hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, score double, positives string"


def expected(rows, anchors, positives=5, negatives=3):
    """All anchors against all rows, without blocks."""
    kept = {}
    for key, v, label, *_ in rows:
        if None in (key, v, label) or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        if sum(x * x for x in row[1]) <= 2**62:
            kept[key] = min(kept.get(key, row), row)
    out = []
    for a in sorted(filter(anchors, kept)):
        scored = sorted((-sum(x * y for x, y in zip(kept[a][1], v)), key, label == kept[a][0])
                        for key, (label, v) in kept.items() if key != a)
        for p_score, p, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and -50 * p_score <= -100 * s[0] <= -95 * p_score]
            out += [(a, p, rank, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 19), st.integers(1, 19), st.integers(1, 19), st.sampled_from([3, 1000, 2**31, 2**62]), st.integers(0, 99))
def test_products_are_exact(m, k, n, size, seed):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
    want = np.array([[(sum(int(x) * int(y) for x, y in zip(r, c)) + 2**63) % 2**64 - 2**63 for c in b.T] for r in a])
    assert (hard_negatives.multiply(a, b, leaf=2) == want).all()


def test_mined_rows_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist(), int(rng.integers(3)), 0.5, "x") for i in range(300)]
    rows += [(300 + i, rows[i % 7][1], i % 3, None, None) for i in range(60)]  # ties
    rows += rows[:40] + [(5, rows[5][1], 2, None, None)]  # repeated rows, and a second label
    rows += [(1000, None, 1, None, None), (1010, [], 1, None, None), (1020, [1.0, None], 1, None, None),
             (1030, [math.nan] * 6, 1, None, None), (1040, [math.inf] * 6, 1, None, None), (1050, [1.0] * 6, None, None, None),
             (None, [1.0] * 6, 1, None, None), (1060, [0.0] * 6, 1, None, None), (1070, [2.0, 1.0], 1, None, None),
             (1080, [1e30] * 6, 1, None, None)]
    table = spark.createDataFrame(rows, ROWS)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, anchor_block=16, row_block=50)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)
    empty = table.where("false")
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).count() == 0
