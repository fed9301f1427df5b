"""Nearest vectors against the inner products of all pairs."""

import math
import random

import pytest

from circula.llm.vector_search import index_vectors, nearest, nearest_vectors


def plain_nearest(vectors, queries, k=5):
    rows = []
    for q, a in queries:
        best = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)[:k]
        rows += [(q, rank, v, -s) for rank, (s, v) in enumerate(best, 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def vectors():
    # Made-up vectors: groups around a few centres, many repeated ones, zeros.
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 0.15) for _ in range(24)] for _ in range(6)]
    rows = [(i, [c + rnd.gauss(0, 0.05) for c in centres[i % 6]]) for i in range(900)]
    return rows + [(900 + i, rows[3][1]) for i in range(60)] + [(1000, [0.0] * 24), (1050, [-3.5] * 24), (1100, [0.0] * 24)]


@pytest.mark.parametrize("block, pass_queries", [(2048, 2048), (70, 5), (3, 100)])
def test_search_equals_all_pairs(spark, vectors, block, pass_queries):
    whole = [(v, [math.floor(256 * x) for x in a]) for v, a in vectors]
    frame = spark.createDataFrame(whole, "vec_id long, vector array<long>").selectExpr("*", "1 as score", "2 as block").repartition(3)
    got = nearest(index_vectors(frame, block), frame.where("vec_id % 50 = 0"), pass_queries=pass_queries)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_nearest(whole, [r for r in whole if r[0] % 50 == 0])


def test_job_skips_unusable_vectors(spark, vectors, tmp_path):
    odd = [(2000, None), (2001, [None] + [9.0] * 23), (2002, [math.nan] * 24), (2050, [math.inf] * 24), (None, [9.0] * 24)]
    spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").where("vec_id < 2000").collect()]
    want = plain_nearest(stored, [r for r in stored if r[0] % 50 == 0])
    assert sorted(map(tuple, nearest_vectors(spark, str(tmp_path)).collect())) == want


def test_few_and_unequal_vectors(spark):
    rows = [(1, [1, 2, 3]), (2, [4]), (2, [4]), (3, []), (50, [2, 1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest(index_vectors(frame), frame.where("vec_id = 50")).orderBy("rank").collect()] == [
        (50, 1, 2, 8), (50, 2, 2, 8), (50, 3, 1, 4), (50, 4, 3, 0)]
    assert nearest(index_vectors(frame.limit(0)), frame).collect() == []
    assert nearest(index_vectors(frame), frame.limit(0)).collect() == []
