"""Hard negatives and nearest neighbours against brute force on vectors that these tests make up."""

import numpy as np

from pitlane.llm import hard_negatives, neighbour_search

ROWS = "vec_id long, embedding array<float>, label int, score string"


def odd_rows(size):
    return [(None, [1.0] * size, 1, "x"), (9900, None, 1, "x"), (9901, [], 1, "x"), (9902, [None] + [1.0] * (size - 1), 1, "x"), (9903, [float("nan")] * size, 1, "x"), (9904, [float("inf")] * size, 1, "x")]


def test_packed_products_are_exact():
    r = np.random.default_rng(1)
    for high in (2, 300, 1 << 15, 1 << 26):
        a, b = r.integers(-high, high, (7, 60)), r.integers(-high // 2, high, (11, 60))
        assert (hard_negatives.exact_scores(a, b) == a @ b.T).all()


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 50)
    r = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(r.normal(size=8))], int(r.integers(0, 3)), "x") for i in range(200)]
    rows += [(200 + i, rows[i][1], i % 2, "x") for i in range(30)]  # equal vectors, so equal scores
    table = spark.createDataFrame(rows + rows[:5] + odd_rows(8) + [(9905, rows[0][1], None, "x"), (9906, [1.0, 2.0], 1, "x")], ROWS)
    out = hard_negatives.mine_hard_negatives(table.where("vec_id % 10 = 0"), table).collect()
    parts = np.floor(np.array([v for _, v, _, _ in rows], float) * 256).astype(int)
    labels, want = np.array([x[2] for x in rows]), []
    for a in range(0, len(rows), 10):
        score = parts @ parts[a]
        order = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:5])]
    assert want and sorted(map(tuple, out)) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table).count() == hard_negatives.mine_hard_negatives(table, table.limit(0)).count() == 0


def test_search_finds_nearly_all_of_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbour_search, "SHARD", 800)
    monkeypatch.setattr(neighbour_search, "QUERY_BLOCK", 40)
    monkeypatch.setattr(neighbour_search, "BEAM", 100)
    r = np.random.default_rng(3)
    vectors = np.float32(r.normal(size=(2000, 16)) * r.uniform(0.5, 2, (2000, 1)))
    vectors[1500:1560] = vectors[7]  # a group of equal vectors, larger than what a query returns
    rows = [(i, [float(x) for x in v], 0, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:3] + odd_rows(16) + [(9905, [0.0] * 16, 1, "x"), (9906, [1.0, 2.0], 1, "x")], ROWS)
    queries = table.where("vec_id % 20 = 0 or vec_id = 9906")
    out = {}
    for x in neighbour_search.nearest_neighbours(table, queries, 10).collect():
        out.setdefault(x.query_id, {})[x.rank] = (x.vec_id, x.score)
    exact, found = vectors.astype(float), 0
    assert sorted(out) == list(range(0, 2000, 20))
    for query, near in out.items():
        score = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(2000), -score)) if i != query][:10]
        found += len({i for i, _ in near.values()} & set(best))
        assert sorted(near) == list(range(1, 11)) and np.allclose([s for _, s in near.values()], [score[i] for i, _ in near.values()])
        assert [near[k] for k in sorted(near)] == sorted(near.values(), key=lambda x: (-x[1], x[0]))
    assert found >= 0.95 * 10 * len(out)
    assert neighbour_search.nearest_neighbours(table.limit(0), queries).count() == 0
