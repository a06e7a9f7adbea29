"""Nearest neighbours against a full comparison."""

import numpy as np

from custodia.llm.nearest import chi_square, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(vectors: dict, query: int, k: int) -> list:
    scores = [(-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    points = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.standard_normal((3000, 16))).astype(np.float32)
    vectors = {i: p.astype(float) for i, p in enumerate(points)}
    rows = nearest_neighbours(spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)).collect()
    got = {}
    for row in rows:
        got.setdefault(row.query_id, []).append(row)
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        found.sort(key=lambda row: row["rank"])
        assert [row["rank"] for row in found] == list(range(1, 21))
        assert [(-row.score, row.vec_id) for row in found] == sorted((-row.score, row.vec_id) for row in found)
        for row in found[:3]:
            assert abs(row.score - vectors[query] @ vectors[row.vec_id]) < 1e-9
        hits += len({row.vec_id for row in found} & {i for i, _ in expected(vectors, query, 20)})
    assert hits / (20 * len(got)) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_small_ids(spark):
    same = [(i, [1.0, 2.0], None) for i in range(40, 0, -1)]
    odd = [
        (60, None, 1),
        (80, [0.0, 0.0], 1),
        (100, [float("nan"), 1.0], 1),
        (120, [None, 1.0], 1),
        (140, [float("inf"), 1.0], 1),
        (None, [9.0, 9.0], 1),
        (160, [1.0, 0.0, 5.0], 1),
        (20, [1.0, 2.0], None),
    ]
    rows = nearest_neighbours(spark.createDataFrame(same + odd, SCHEMA), k=5).collect()
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in rows}}
    assert found == {20: [1, 2, 3, 4, 5], 40: [1, 2, 3, 4, 5]}


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).collect() == []


def test_chi_square_distribution():
    assert chi_square(0) == 0
    assert abs(chi_square(15.507, 8) - 0.95) < 1e-4
