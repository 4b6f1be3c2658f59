import numpy as np

from seatwise.llm import embedding_dedup as own

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(own, "GROUP_ROWS", 60)  # so that labels are split into blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 32))
    vectors = [c + rng.normal(size=32) * rng.choice([0, 0.08, 0.14]) for c in centres for _ in range(12)]
    vectors = np.array(vectors + vectors[:20], np.float32).astype(float)
    labels = [i % 2 for i in range(300)] + [i % 2 for i in range(20)]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(close, False)
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.array([min(component[i], *component[close[i]]) if close[i].any() else component[i]
                              for i in range(len(vectors))])
    rows = [(i, v.tolist(), label, "old") for i, (v, label) in enumerate(zip(vectors, labels))]
    got = {r.vec_id: r for r in own.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    links = [got[i].n_links for i in range(len(vectors))]
    assert all(a <= b for a, b in zip(links, close.sum(axis=1)))
    assert sum(links) >= 0.99 * close.sum()
    assert np.mean([got[i].component_id == component[i] for i in range(len(vectors))]) > 0.98


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, ""), (3, [1.0, 0.0], 2, ""), (4, [1.0, 0.0], None, ""),
            (5, None, 1, ""), (6, [0.0, 0.0], 1, ""), (7, [1.0, None], 1, ""), (8, [float("nan"), 1.0], 1, ""),
            (9, [float("inf"), 0.0], 1, ""), (10, [], 1, ""), (11, [1.0], 1, ""), (12, [1.0, 0.0], 1, "")]
    found = own.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (2, 1, i == 1) if i in (1, 2, 12) else (0, i, True) for i in range(1, 13)}
    assert own.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
