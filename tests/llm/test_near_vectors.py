"""Links between near vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tidyflow.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, node string"


def vectors() -> list[tuple]:
    """Made-up vectors: a large group of near copies, small groups, equal ones, and odd ones."""
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((40, 24))
    near = [centres[0] + 0.08 * chance.standard_normal(24) for _ in range(120)]
    near += [c * size + 0.05 * size * chance.standard_normal(24) for c in centres[1:30] for size in (1, 1, 50)]
    near += [centres[31]] * 25 + [centres[32], -centres[32], 3 * centres[32]]
    rows = [(int(i), v.tolist(), 1, "c", "n") for i, v in zip(chance.permutation(len(near)), near, strict=True)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0], [2.0], centres[31].tolist() + [0.0]]
    return rows + [(1000 + i, v, None, "c", "n") for i, v in enumerate(odd)]


def linked(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    units = {}
    for i, v, *_ in rows:
        v = np.array(v or [0.0], np.float32).astype(float)
        if np.isfinite(v).all() and v.any():
            units[i] = v / np.linalg.norm(v)
    near = {i: {j for j in units if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.95} for i in units}
    out = {}
    for i, *_ in rows:
        reached, new = {i}, {i}
        while new:
            new = set().union(*(near.get(j, set()) for j in new)) - reached
            reached |= new
        out[i] = len(near.get(i, ())), min(reached)
    return out


@pytest.mark.parametrize(("bucket_size", "part_size"), [(1024, 1024), (1024, 30), (64, 40)])
def test_links_match_all_pairs(spark, bucket_size, part_size):
    rows = vectors()
    expected = linked(rows)
    got = near_vectors.link_near_vectors(spark.createDataFrame(rows, SCHEMA), bucket_size=bucket_size, part_size=part_size).collect()
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert all(found[i][0] <= n for i, (n, _) in expected.items())  # never one too many
    if bucket_size > len(rows):  # all meet in one bucket
        assert found == expected
    assert sum(n for n, _ in found.values()) >= 0.9 * sum(n for n, _ in expected.values())


def test_no_vectors_give_no_rows(spark):
    assert near_vectors.link_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_estimates_are_unbiased_and_keep_to_their_bounds():
    chance = np.random.default_rng(8)
    units = chance.standard_normal((400, 64))
    units[200:] = units[:200] + 0.3 * chance.standard_normal((200, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found, error = near_vectors.estimates(*near_vectors.coded(units), units)
    away = (found - units @ units.T) / error[:, None]
    away = away[~np.eye(400, dtype=bool)]
    assert abs(away.mean()) < 0.05 and np.abs(away).max() < 6 and (np.abs(away) > near_vectors.CONFIDENCE).mean() < 1e-3
