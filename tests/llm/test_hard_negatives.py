"""Hard negatives against comparing every pair, on made-up vectors."""

import numpy as np
import pytest

from closepass.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, window string"


def brute_force(rows, step):
    """``rows``: id, vector or None, label."""
    able = {i: ([int(np.floor(256 * np.float32(x).astype(float))) for x in v], y) for i, v, y in rows if v is not None and y is not None
            and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (va, ya) in able.items():
        if a % step:
            continue
        scores = sorted((-sum(p * q for p, q in zip(va, v)), i, y == ya) for i, (v, y) in able.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2]][: hard_negatives.POSITIVES]:
            near = [s for s in scores if not s[2] and 50 * -ps <= 100 * -s[0] <= 95 * -ps][: hard_negatives.NEGATIVES]
            out += [(a, p, k + 1, i, -ps, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    """Made-up vectors: clusters, many copies that tie, short, empty, long, unusable and zero ones, few of label 9."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 20))
    rows = []
    for i in range(600):
        vector = centres[i % 12] + rng.normal(size=20) * rng.choice([0.1, 1, 3])
        rows.append((i, (vector / 5).astype(np.float32).tolist(), int(rng.integers(0, 5))))
    rows += [(i, rows[7][1], int(i % 3)) for i in range(600, 680)]
    odd = [None, [], [0.0] * 20, [0.5] * 3, [1.0, None], [float("nan")] * 20, [float("inf"), 1.0], [40.0] * 20]
    return rows + [(700 + i, v, i % 2) for i, v in enumerate(odd)] + [(720, rows[3][1], None), (740, rows[5][1], 9), (741, rows[4][1], 9)]


@pytest.mark.parametrize("anchors", [7, 100_000])
def test_equal_to_brute_force(spark, made_up, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchors)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 50)
    table = spark.createDataFrame([(*r, 1, "x") for r in made_up], SCHEMA).repartition(3)
    got = sorted(map(tuple, hard_negatives.mine(table, 20).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()))
    assert got == brute_force(made_up, 20) and len(got) > 200
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_searches_above_any_threshold_are_whole():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(300, 30)) * rng.choice([1, 50], (300, 1))).astype(np.int64)
    index = hard_negatives.RowIndex(vectors)
    for query in vectors[:20]:
        scores = vectors @ query
        for threshold in (-np.inf, -5.0, 0.0, 1.0, float(np.median(scores)), float(scores.max())):
            rows, found = index.above(query, threshold)
            assert rows.tolist() == np.flatnonzero(scores >= threshold).tolist() and (found == scores[rows]).all()
