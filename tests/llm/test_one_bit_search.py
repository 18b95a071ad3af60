import numpy as np

from orderflow.llm.one_bit_search import index_vectors, nearest


def exact(vectors, queries, count):
    out = {}
    for q in queries:
        scores = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out[q] = [i for _, i in scores[:count]]
    return out


def test_recall_against_comparing_all(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((12, 24))
    vectors = {i: centres[i % 12] * 0.5 + draw.standard_normal(24) for i in range(1500)}
    vectors |= {2000 + i: vectors[3] for i in range(40)}  # ties
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    indexed = index_vectors(frame)
    got = {}
    for r in nearest(indexed, indexed.where("id % 20 = 3 or id = 2000"), 10, block=400).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    expected = exact(vectors, got, 10)
    hits = sum(len(set(got[q]) & set(expected[q])) for q in got)
    assert hits / (10 * len(got)) > 0.99 and len(got) == 78
    assert got[2000] == expected[2000]


def test_odd_vectors(spark):
    bad = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [bad, 1.0]), (7, [float("inf"), 1.0]),
            (8, []), (9, [1.0, 2.0, 3.0]), (10, [2.0, 1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    indexed = index_vectors(frame)
    assert sorted(r["id"] for r in indexed.collect()) == [1, 2, 9, 10]
    got = [tuple(r) for r in nearest(indexed, indexed, 5).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 2.0), (1, 2, 10, 2.0), (2, 1, 10, 5.0), (2, 2, 1, 2.0), (10, 1, 2, 5.0), (10, 2, 1, 2.0)]
    assert nearest(indexed.limit(0), indexed.limit(0)).count() == 0


def test_very_large_and_small_vectors_are_ranked(spark):
    rows = [(1, [1.0, 0.5]), (2, [1e200, 1.0]), (3, [1e-200, 1e-201]), (4, [2.0, 1.0]), (5, [-1e300, 2.0]), (6, [3e100, 1.0])]
    indexed = index_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest(indexed, indexed.where("id = 1"), 3).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [2, 6, 4]


def test_repeated_rows_count_once(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.standard_normal(8) for i in range(60)}
    rows = [(i, v.tolist()) for i, v in vectors.items() for _ in range(1 + i % 3)] + [(0, [9.0] * 8)]
    indexed = index_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {}
    for r in nearest(indexed, indexed.where("id % 2 = 0"), 5, block=40).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == exact(vectors, got, 5)
