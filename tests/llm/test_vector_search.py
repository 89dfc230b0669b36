import math
import random

from pantry.llm import vector_search


def test_equals_brute_force(spark, tmp_path, monkeypatch):
    """Many ties and repeated vectors, over several shards, with odd rows."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    rng = random.Random(8)
    rows = [(i, [rng.choice([-0.5, 0.01, 0.25, rng.gauss(0, 0.3)]) for _ in range(8)]) for i in range(900)]
    rows += [(i, rows[40][1]) for i in range(900, 940)]
    odd = [(1000, None), (1020, [math.nan] * 8), (1040, [None] + [1.0] * 7), (None, [9.0] * 8), (1060, [math.inf] * 8)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").where("vec_id < 1000").collect()}
    expected = {
        (q, n, v, -s)
        for q in stored if q % 20 == 0
        for n, (s, v) in enumerate(sorted((-sum(a * b for a, b in zip(stored[q], x)), v) for v, x in stored.items() if v != q)[:20], 1)
    }
    assert {tuple(r) for r in vector_search.nearest_embeddings(spark, str(tmp_path)).collect()} == expected


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3]), (1, [3]), (2, [])], "vec_id long, vector array<long>")
    got = vector_search.top_inner_products(vectors, "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert vector_search.top_inner_products(vectors.limit(0), "vec_id = 0").count() == 0
