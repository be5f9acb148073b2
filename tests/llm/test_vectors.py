"""Near-duplicate vectors and hard negatives against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import hard_negatives, near_vectors

VECTORS = "vec_id long, label long, vector array<double>"
ODD = [(9001, 1, None), (9002, 1, [0.0] * 8), (9003, 1, [float("nan")] + [1.0] * 7), (9004, 1, [None] + [1.0] * 7), (9005, 1, [1.0])]


def clouds(seed, sizes, noise, dim=8):
    """Groups of rows around random directions, with labels 0 and 1."""
    random = np.random.default_rng(seed)
    rows = [centre + noise * random.normal(size=dim) for centre, n in zip(random.normal(size=(len(sizes), dim)), sizes) for _ in range(n)]
    return [(i, i % 2, (v * random.uniform(0.5, 2)).tolist()) for i, v in enumerate(rows)]


def all_links(rows, limit):
    """Number of links and component of every row, from all pairs."""
    good = [r for r in rows if r[1] is not None and r[0] < 9000]
    units = np.array([r[2] for r in good])
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[1] for r in good])
    close = (units @ units.T >= limit) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    group = np.array([r[0] for r in good])
    while True:
        lowest = np.minimum(group, np.where(close, group, 1 << 40).min(axis=1))
        if (lowest == group).all():
            break
        group = lowest
    found = {r[0]: (0, r[0]) for r in rows}
    return found | {r[0]: (int(n), int(g)) for r, n, g in zip(good, close.sum(axis=1), group)}


@pytest.mark.parametrize("leaf_rows", [2_000, 50])
def test_links_match_all_pairs(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(near_vectors, "TREES", 12)
    # A tight group of copies, loose ones around the limit, pairs and single rows.
    rows = clouds(1, [150, 100, 100, 20] + [2] * 40 + [1] * 100, 0.12)
    rows += [(7000, None, rows[0][2]), (7001, 0, [1e-200 * x for x in rows[0][2]])] + ODD
    repeated = spark.createDataFrame(rows + rows[:5], VECTORS).withColumn("hub", F.lit("own"))
    found = near_vectors.link(repeated, 0.93).collect()
    want = all_links(rows, 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want and len(found) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_most_links_are_found_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 20)
    rows = clouds(2, [3] * 700, 0.07, dim=32)
    found = near_vectors.link(spark.createDataFrame(rows, VECTORS), 0.93).collect()
    want = sum(n for n, _ in all_links(rows, 0.93).values())
    assert 0.9 * want <= sum(r.n_links for r in found) <= want


def plain_negatives(rows, anchors):
    out = []
    for anchor, own, a in rows:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(int(x) * int(y) for x, y in zip(a, v)), i, label) for i, label, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [r for r in ranked if r[2] != own and 30 * -score <= 100 * -r[0] <= 90 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:10], start=1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [20, 3e6])
def test_hard_negatives_match_all_pairs(spark, scale):
    rows = [(i, label, np.floor(scale * np.array(v)).tolist()) for i, label, v in clouds(3, [60, 5, 5] + [1] * 130, 0.2)]
    rows += [(5000 + i, i % 2, rows[i][2]) for i in range(10)] + [(6000, 0, [0.0] * 8)]  # ties, and scores of 0
    odd = [r for r in ODD if r[0] != 9002] + [(9006, None, rows[0][2]), (None, 1, rows[0][2]), (9007, 1, [1e300] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:3], VECTORS).withColumn("norm", F.lit("own"))
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0})


def test_bounds_leave_out_far_batches():
    near, far = np.array([[100.0, 1.0]]), np.array([[-1.0, 90.0], [-2.0, 95.0]])
    directions = np.array([[0.0, 1.0]])
    norms, far_norms = np.linalg.norm(near, axis=1), np.linalg.norm(far, axis=1)
    low, high = hard_negatives.score_bounds(hard_negatives.angles(near, norms, directions), norms,
                                            hard_negatives.angles(far, far_norms, directions), far_norms)
    assert (low <= (near @ far.T).min()) and (near @ far.T).max() <= high < 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert near_vectors.link(none, 0.93).count() == 0
    assert hard_negatives.mine(none, F.col("vec_id") % 10 == 0).count() == 0
