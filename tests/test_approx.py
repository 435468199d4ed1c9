"""Approximate, sampled and graph reports against brute-force answers."""

import bisect
from collections import defaultdict
from farebox.plans.models import Models
from pyspark.sql import functions as F


def _completed(fct):
    return fct.where(F.col("trip_status") == "completed")


def test_components_of_a_long_chain(spark):
    # A made-up chain r0-d1-r1-d2-...: one component, labelled by its smallest driver.
    n = 300
    edges = [(i, i + 1) for i in range(n)] + [(i + 1, i + 1) for i in range(n)]
    from farebox.operators.graph import bipartite_components

    left, right = bipartite_components(spark.createDataFrame(edges, "rider long, driver long"), "rider", "driver")
    assert {r.label for r in left.collect()} == {1}
    assert {r.label for r in right.collect()} == {1}
    assert right.count() == n
