"""Exact nearest neighbours against a brute-force NumPy search, on real features and on built vectors."""

from __future__ import annotations

import numpy as np

from tidewater.operators import neighbours, stats
from tidewater.operators.neighbours import nearest
from tidewater.plans import features


def _brute(keys, vecs, k, order=None):
    out = {}
    for i, key in enumerate(keys):
        d = np.sqrt(((vecs - vecs[i]) ** 2).sum(axis=1))
        cands = [(round(float(d[j]), 9), keys[j]) for j in range(len(keys))
                 if j != i and (order is None or order[j] < order[i])]
        out[key] = [c[1] for c in sorted(cands)[:k]]
    return out


def test_nearest_days_matches_brute_force(spark, small_dir):
    feats = features.features_from(spark, small_dir)
    z = stats.standardize(feats, features.FEATURES).toPandas()
    keys = [(r.record_date, r.person) for r in z.itertuples()]
    vecs = z[features.FEATURES].astype(float).fillna(0.0).to_numpy()
    expected = _brute(keys, vecs, 6)
    got = {}
    for r in features.nearest_days(feats, 6).orderBy("neighbour_rank").collect():
        got.setdefault((r.record_date, r.person), []).append((r.neighbour_date, r.neighbour_person))
    assert got == {k: v for k, v in expected.items() if v}


def test_blocks_ties_and_order(spark):
    rng = np.random.default_rng(7)
    rows = [(i, int(i // 10), [float(x) for x in rng.integers(0, 4, size=3)]) for i in range(300)]
    df = spark.createDataFrame([(i, t, *v) for i, t, v in rows], "id long, t long, a double, b double, c double")
    keys = [r[0] for r in rows]
    vecs = np.array([r[2] for r in rows])
    # small blocks force many block pairs; integer coordinates force many exact ties
    got = {}
    for r in nearest(df, ["id"], ["a", "b", "c"], 4, rows_per_block=37).orderBy("neighbour_rank").collect():
        got.setdefault(r.id, []).append(r.nb_id)
    assert got == _brute(keys, vecs, 4)
    past = {}
    for r in nearest(df, ["id"], ["a", "b", "c"], 3, order_col="t", rows_per_block=50).orderBy("neighbour_rank").collect():
        past.setdefault(r.id, []).append(r.nb_id)
    expected = _brute(keys, vecs, 3, order=[r[1] for r in rows])
    assert past == {k: v for k, v in expected.items() if v}


def test_far_blocks_are_skipped(spark, monkeypatch):
    """Six far groups of points: hardly any row needs a block of another group, and results stay exact."""
    rng = np.random.default_rng(3)
    vecs = np.vstack([rng.normal(size=(100, 3)) + 1000 * np.array([g, g % 2, g % 3]) for g in range(6)])
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(vecs)], "id long, a double, b double, c double")
    pairs = []
    whole = neighbours.search_reachable

    def counted(searched, blocks, k):
        pairs.append((searched.selectExpr("block", "explode(reachable)").distinct().count(), blocks.select("block").distinct().count()))
        return whole(searched, blocks, k)

    monkeypatch.setattr(neighbours, "search_reachable", counted)
    got = {}
    for r in nearest(df, ["id"], ["a", "b", "c"], 4, rows_per_block=25).orderBy("neighbour_rank").collect():
        got.setdefault(r.id, []).append(r.nb_id)
    assert got == _brute(list(range(600)), vecs, 4)
    ((searched, blocks),) = pairs
    assert blocks >= 24 and searched < blocks * (blocks - 1) / 3


def test_a_vector_that_most_rows_share(spark):
    """Copies beyond the first k + 1 find those, in both forms; others find the copies with the smallest keys."""
    rows = [(i, i // 7, 0.0 if i % 5 else float(i), None) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, t long, a double, b double")
    vecs = np.array([[r[2]] for r in rows])
    for order in (None, "t"):
        got = {}
        for r in nearest(df, ["id"], ["a", "b"], 3, order_col=order, rows_per_block=20).orderBy("neighbour_rank").collect():
            got.setdefault(r.id, []).append(r.nb_id)
        expected = _brute(list(range(200)), vecs, 3, [r[1] for r in rows] if order else None)
        assert got == {k: v for k, v in expected.items() if v}


def test_no_rows_and_one_row(spark):
    df = spark.createDataFrame([(1, 2.0)], "id long, a double")
    assert nearest(df, ["id"], ["a"], 3).count() == 0 == nearest(df.limit(0), ["id"], ["a"], 3).count()
