"""The metric range join against all pairs of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from pointmend.llm import metric_join as m


def brute_force(rows):
    units = {}
    for i, v in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.array(v, np.float64)
            units[i] = x / np.linalg.norm(x)
    links = {i: [k for k, y in units.items() if k != i and len(x) == len(y) and x @ y >= 0.95] for i, x in units.items()}
    expected = []
    for i, _ in rows:
        seen, open_ = {i}, [i]
        while open_:
            new = [k for k in links.get(open_.pop(), []) if k not in seen]
            seen.update(new)
            open_ += new
        low = min(seen)
        expected.append((i, len(links.get(i, [])), low, i == low))
    return sorted(expected)


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 6))
    rows = [centres[rng.integers(30)] + 0.22 * rng.standard_normal(6) for _ in range(500)]
    rows += [2.0 * rows[0], rows[1], rows[1], rows[1]]
    rows = [r.astype(np.float32).astype(float).tolist() for r in rows]
    rows += [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1.0, 2.1], [1.0]]
    ids = rng.permutation(len(rows)).tolist()
    return list(zip(ids, rows))


@pytest.mark.parametrize("block", [16, 100, m.BLOCK])
def test_links_and_components_equal_all_pairs(spark, block):
    rows = vectors()
    expected = brute_force(rows)
    assert max(n for _, n, _, _ in expected) > 5
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert sorted(map(tuple, m.similar_vectors(table, block=block).collect())) == expected


def test_empty_table(spark):
    assert m.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
