"""Invariants of the learned steps: geo clusters, split, clusters, price model."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from valora.operators import clusters


def test_silhouette_of_repeated_rows_equals_a_direct_calculation(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b)) for a, b in rng.integers(0, 6, (300, 2))] + [(40.0, 40.0)]
    labels = [2 if a == 40 else int(a > 2) for a, _ in rows]
    x, y = np.array(rows), np.array(labels)
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    direct = []
    for i, own in enumerate(y):
        a = apart[i, y == own].sum() / max(1, (y == own).sum() - 1)
        b = min(apart[i, y == c].mean() for c in set(labels) - {own})
        direct.append((b - a) / max(a, b) if (y == own).sum() > 1 else 0.0)
    points = clusters.distinct_points(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).withColumn(
        "_labels", F.array(F.when(F.col("a") == 40, 2).otherwise((F.col("a") > 2).cast("int")), F.lit(0)))
    for block_points in (10, 4096):
        found = clusters.mean_silhouettes(points, ["a", "b"], [3, 1], block_points)
        assert np.allclose(found, [np.mean(direct), 0], atol=1e-9)


def test_points_of_a_neighbourhood_stay_together_during_the_search(spark):
    points = spark.range(4000).selectExpr("id AS _point", "id % 40 AS _group")
    dealt = clusters._dealt_by_group(points, together=50).withColumn("place", F.spark_partition_id())
    places = dealt.groupBy("_group").agg(F.count_distinct("place").alias("places"), F.count("*").alias("n")).collect()
    assert len(places) == 40 and all(p["places"] <= 2 and p["n"] == 100 for p in places)


def test_distance_sums_take_one_row_a_point():
    """However many clusters are tried, so that what is shuffled grows with the points alone."""
    left = pd.DataFrame({"_point": [7, 8], "a": [0.0, 3.0]})
    right = pd.DataFrame({"_labels": [[0, 0], [1, 0], [1, 2]], "_n": [2, 1, 1], "a": [1.0, 3.0, 5.0]})
    found = clusters._distance_sums(["a"], [2, 3])(left, right)
    assert found["_point"].tolist() == [7, 8]
    assert np.allclose(np.stack(found["_sums"]), [[2, 8, 5, 0, 5], [4, 2, 4, 0, 2]])
