import numpy as np

from showmetrics.llm import embeddings
from showmetrics.llm.embeddings import cells_to_visit, near_vectors


def _rows():
    """Vectors made up for the test: tight and loose groups, copies, and some that can't link."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 7))
    rows = []
    for i in range(400):
        vector = centres[i % 12] + rng.normal(size=7) * (0.03, 0.1, 0.3)[i % 3]
        rows.append((i, [float(x) for x in vector], i % 2))
    rows += [(400 + i, rows[5][1], 1) for i in range(6)]
    rows += [
        (500, None, 1),
        (501, [0.0] * 7, 1),
        (502, [1.0, None, *[0.0] * 5], 1),
        (503, [float("nan"), *[1.0] * 6], 1),
        (504, [float("inf"), *[1.0] * 6], 1),
        (505, rows[5][1], None),
        (506, [x * 1e200 for x in rows[5][1]], 1),
    ]
    return rows


def test_links_equal_all_pairs(spark):
    rows = _rows()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, near string")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).collect()}
    good = [r for r in rows if r[2] is not None and (r[0] < 500 or r[0] == 506)]
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    unit = np.array([r[1] for r in good])
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    group = ids.copy()
    for _ in range(50):
        group = np.array([group[line].min() for line in near])
    expected = {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(1), group)}
    expected |= {i: (0, i) for i in range(500, 506)}
    assert found == expected


def test_long_vectors_equal_all_pairs(spark, monkeypatch):
    """Many small cells, and most pairs close to the limit."""
    monkeypatch.setattr(embeddings, "CELL", 2)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 64))
    vectors = np.repeat(centres, 25, axis=0) + rng.normal(size=(1500, 64)) * 0.14
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98).sum(1) - 1
    found = {r["id"]: r["n_links"] for r in near_vectors(table).collect()}
    assert near.sum() > 5000 and found == dict(enumerate(near.tolist()))


def test_a_link_counts_at_both_ends(spark, monkeypatch):
    """Separate pairs, and so short a search that many vectors visit a partner who does not visit back."""
    monkeypatch.setattr(embeddings, "CELL", 2)
    monkeypatch.setattr(embeddings, "SHARES", 0.5)
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(700, 64)), 2, axis=0) + rng.normal(size=(1400, 64)) * 0.13
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r["id"]: r["n_links"] for r in near_vectors(table).collect()}
    assert sum(found.values()) > 500
    assert all(found[i] == found[i + 1] <= 1 for i in range(0, 1400, 2))


def test_repeated_ids_keep_their_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 0, None)]


def test_traversal_visits_cells_in_order():
    rng = np.random.default_rng(1)
    first, second = rng.random(9), rng.random(6)
    cells = list(cells_to_visit(first, second, 0.8))
    total = first[:, None] + second
    assert sorted(cells) == sorted(zip(*(x.tolist() for x in np.nonzero(total <= 0.8))))
    assert all(np.diff([total[c] for c in cells]) >= 0)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
