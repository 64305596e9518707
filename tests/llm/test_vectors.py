import numpy as np
import pytest
from pyspark.sql import functions as F

from outlay.llm.vector_search import quantized, top_inner_products


def brute(vectors, k):
    rows = {}
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        rows |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return rows


@pytest.mark.parametrize("rows", [0, 7, 900])
def test_equals_brute_force(spark, rows):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(5, 8))
    data = {i: (centres[i % 5] + 0.2 * draw.normal(size=8)) for i in range(rows)}
    data |= {i: centres[0] for i in range(rows // 2, rows * 3 // 4)}  # many equal vectors
    given = [(i, [float(x) for x in v], "x") for i, v in data.items()]
    given += [(10_000, None, "x"), (10_020, [1.0, None], "x"), (10_040, [float("nan")] * 8, "x"), (10_060, [float("inf")] * 8, "x")]
    frame = spark.createDataFrame(given, "vec_id long, embedding array<double>, pivot string")
    found = top_inner_products(frame.withColumn("v", quantized(F.col("embedding"))), "vec_id", "v", F.col("vec_id") % 20 == 0, block_rows=64, pivots=8)
    whole = {i: np.floor(64 * v).astype(int) for i, v in data.items()}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == brute(whole, 20)
