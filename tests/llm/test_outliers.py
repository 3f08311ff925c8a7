"""The usual vector of a group against the tightest of all its subsets."""

from itertools import combinations

import numpy as np
import pytest

from formline.llm import quality


def steadied(points: np.ndarray) -> np.ndarray:
    return np.cov(points.T, bias=True) * quality.CORRECTION + np.diag([s ** 2 for s in quality.SPREADS.values()])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_estimate_is_that_of_the_tightest_subset(spark, seed):
    """Nine of twelve made-up vectors lie together; the others lie together elsewhere."""
    rnd = np.random.default_rng(seed)
    points = np.vstack([rnd.normal(0, 1, (9, 4)), rnd.normal(0, 1, (3, 4)) + [9, -9, 9, 9]])
    best = min(combinations(range(12), 9), key=lambda s: np.linalg.det(steadied(points[list(s)])))
    columns = [f"{g}_key" for g in quality.GROUP] + list(quality.FEATURES)
    rows = spark.createDataFrame([("en", "web", *p) for p in points.tolist()] + [("en", "alone", 1.0, 2.0, 3.0, 4.0)], columns)
    found = {r.source_key: r for r in quality.usual_vectors(rows).collect()}
    assert len(found) == 2
    chosen = points[list(best)]
    inverse = np.linalg.inv(steadied(chosen))
    for i, x in enumerate(quality.FEATURES):
        assert found["web"][f"mean_{x}"] == pytest.approx(chosen[:, i].mean())
        assert found["alone"][f"mean_{x}"] == i + 1
        for j, y in enumerate(quality.FEATURES):
            if x <= y:
                assert found["web"][f"i_{x}_{y}"] == pytest.approx(inverse[i, j], abs=1e-9)
