"""Neighbour search against brute force, on random vectors and the test tables."""

import numpy as np
from tests.conftest import data_dir

from wxspark.llm import neighbours
from wxspark.sources.tables import read_table


def brute_force(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [int(ids[i]) for i in order], scores[order]


def test_recall_on_test_vectors(spark):
    table = read_table(spark, data_dir("sf0.01"), "embeddings")
    rows = [r for r in table.collect() if r.embedding]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    found = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        want, _ = brute_force(ids, vectors, i, 20)
        got = sorted(found[int(ids[i])])
        assert [x[0] for x in got] == list(range(1, 21))
        assert all(abs(s - vectors[i] @ vectors[np.flatnonzero(ids == v)[0]]) < 1e-12 for _, v, s in got)
        hits += len({x[1] for x in got} & set(want))
        total += 20
    assert hits / total >= 0.9


def test_odd_vectors_copies_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 30)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(100)] + [(i, [1.0] * 8) for i in range(100, 160)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] + [1.0] * 7), (203, [float("inf")] + [1.0] * 7), (204, [None] + [1.0] * 7), (205, [1.0]), (206, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, score int")
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for r in neighbours.nearest(table, table, k=5, coverage=1.0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert set(found) == set(range(160))
    equal = [([v for _, v in sorted(found[i])] == brute_force(ids, vectors, i, 5)[0]) for i in range(160)]
    assert np.mean(equal[:100]) > 0.9 and all(equal[100:])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(few, few.filter("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 3)]
    assert neighbours.nearest(few.limit(0), few).count() == 0
