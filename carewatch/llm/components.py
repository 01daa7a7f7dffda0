"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that its edges lead to) for every end of an edge ``a``, ``b``.

    Each round hands the smallest label on to neighbours, then replaces every
    label by its own label, so long chains shrink quickly.
    """
    both = materialize(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), F.col("component").alias("before"))
        lower = materialize(lower)
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        changed = lower.join(jump, "label").select("node", F.col("onward").alias("component"), "before")
        changed = materialize(changed)
        labels = changed.select("node", "component")
        if changed.where("component <> before").isEmpty():
            return labels
