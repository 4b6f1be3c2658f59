import os

import numpy as np
import pytest

from seatwise.llm import nearest_neighbours as nn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def brute_force(rows: dict[int, np.ndarray], queries: list[int], most: int) -> dict[int, list[tuple]]:
    result = {}
    for query in queries:
        scored = [(-float(np.dot(v, rows[query])), i) for i, v in rows.items() if i != query and len(v) == len(rows[query])]
        result[query] = [(i, -s) for s, i in sorted(scored)[:most]]
    return result


def found(df) -> dict[int, list[tuple]]:
    result = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(result[r.query_id])
    return result


def assert_same(got, want):
    assert got.keys() == {k for k, v in want.items() if v}
    for query, rows in got.items():
        assert [i for i, _ in rows] == [i for i, _ in want[query]], query
        assert np.allclose([s for _, s in rows], [s for _, s in want[query]], rtol=1e-12, atol=1e-12)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(nn, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(nn, "QUERY_BLOCK", 40)


def test_copies_lengths_and_odd_vectors(spark, small_blocks):
    """Vectors of several lengths and sizes, 700 copies of one, and vectors that take no part."""
    rng = np.random.default_rng(3)
    vectors = {i: (rng.standard_normal(16) * rng.uniform(0.1, 9)).astype(np.float32) for i in range(1500)}
    vectors |= {i: vectors[7] for i in range(1500, 2200)}
    vectors |= {i: rng.standard_normal(3).astype(np.float32) for i in range(2200, 2210)}
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [None] + [1.0] * 15), (3060, [float("nan")] * 16),
           (3080, [float("inf")] + [1.0] * 15), (3100, []), (None, [1.0] * 16)]
    rows = [(i, v.tolist(), 0, "x", "y") for i, v in vectors.items()] + [(i, v, None, None, None) for i, v in odd]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)    # the first fifty ids stand there twice
    asked = table.where("vec_id % 20 = 0").distinct()
    exact = {i: v.astype(float) for i, v in vectors.items()}
    assert_same(found(nn.nearest_neighbours(table, asked, 20)),
                brute_force(exact, [i for i in exact if i % 20 == 0], 20))


def test_recall_on_the_sample_embeddings(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()}
    want = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    got = found(nn.embedding_neighbours(spark, base))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.99 * sum(map(len, want.values()))


def test_estimates_stay_within_their_bound():
    rng = np.random.default_rng(4)
    vectors, query = rng.standard_normal((4000, 64)), rng.standard_normal(64)
    bits, scale, bound = nn.encode(vectors)
    signs = np.unpackbits(bits, axis=1) * 2.0 - 1
    errors = np.abs(scale * (signs @ (nn.rotation(64) @ query)) - vectors @ query)
    assert np.mean(errors <= bound * np.linalg.norm(query)) > 0.99


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nn.nearest_neighbours(table, table).count() == 0
