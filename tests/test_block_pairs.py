"""Pairing all rows with all others, block by block."""

import numpy as np
import pyarrow as pa

from platewise.operators import similarity as sim


def test_vectors_are_not_copied_through_a_shuffle(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(20)], "id long, vec array<double>")
    pairs = sim.cosine_pairs(vectors, "id", "a", "b", False)
    assert "hashpartitioning" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == 190
