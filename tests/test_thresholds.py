"""The grouped threshold search equals a row-by-row brute force, ties included."""

import itertools
import random

import numpy as np
import pytest

from formline.operators import thresholds as th


def decide(p, t):
    ok = [c for c in range(3) if p[c] >= t[c]]
    pool = ok if ok else [0, 1, 2]
    return max(pool, key=lambda c: (p[c], -c))


def macro_precision(y, yhat):
    classes = sorted(set(y) | set(yhat))
    out = []
    for c in classes:
        pred = sum(1 for h in yhat if h == c)
        tp = sum(1 for a, h in zip(y, yhat) if a == h == c)
        out.append(tp / pred if pred else 0.0)
    return sum(out) / len(out)


def brute_scores(rows, grids):
    y = [r[3] for r in rows]
    out = []
    for t in itertools.product(*grids):
        out.append((t, macro_precision(y, [decide(r[:3], t) for r in rows])))
    return out


def brute_tune(rows):
    best_t, best = None, -1.0
    for t, s in brute_scores(rows, [th.COARSE] * 3):
        if s > best:
            best_t, best = t, s
    grids = [th.fine_grid(c) for c in best_t]
    for t, s in brute_scores(rows, grids):
        if s > best:
            best_t, best = t, s
    return best_t, best


def made_up_rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b, c = rng.choice([1, 2, 3, 4, 5, 6]), rng.choice([1, 2, 3]), rng.choice([1, 2, 3, 4, 5, 6])
        s = a + b + c
        rows.append((a / s, b / s, c / s, rng.choice([0, 1, 2, 2])))
    rows += [(0.4, 0.2, 0.4, 2), (1 / 3, 1 / 3, 1 / 3, 1), (0.4875, 0.0125, 0.5, 0)]
    return rows


@pytest.mark.parametrize("seed", [1, 7])
def test_grid_equals_brute_force(spark, seed):
    rows = made_up_rows(seed)
    df = spark.createDataFrame(rows, "p0 double, p1 double, p2 double, target int")
    got = {(r.t0, r.t1, r.t2): r.score for r in th.grid_scores(df).collect()}
    want = dict(brute_scores(rows, [th.COARSE] * 3))
    assert len(got) == 729
    for t, s in want.items():
        assert np.isclose(got[t], s, rtol=0, atol=1e-12), t


def test_tune_equals_brute_force(spark):
    rows = made_up_rows(3)
    df = spark.createDataFrame(rows, "p0 double, p1 double, p2 double, target int")
    r = th.tune(df).first()
    t, s = brute_tune(rows)
    assert (r.t0, r.t1, r.t2) == t
    assert np.isclose(r.score, s, atol=1e-12)
