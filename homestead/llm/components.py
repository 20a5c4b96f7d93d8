"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``label``, the smallest vertex of its component, for every vertex of an edge.

    ``edges`` has long columns ``a`` and ``b``. Each round, a vertex takes the
    smallest label among its neighbours and then its label's label. Labels
    settle in about as many rounds as the logarithm of the longest path.
    """
    both = edges.select(F.col("a").alias("vertex"), F.col("b").alias("near"))
    both = staged(both.union(both.select("near", "vertex")).where("vertex <> near").distinct(), "graph-edges")
    labels = staged(both.groupBy("vertex").agg(F.least(F.min("near"), F.col("vertex")).alias("label")), "graph-labels")
    while True:
        near = labels.select(F.col("vertex").alias("near"), F.col("label").alias("other"))
        least = both.join(near, "near").groupBy("vertex").agg(F.min("other").alias("other"))
        moved = labels.join(least, "vertex").select("vertex", F.col("label").alias("old"), F.least("label", "other").alias("via"))
        up = labels.select(F.col("vertex").alias("via"), F.col("label").alias("above"))
        following = staged(
            moved.join(up, "via").select("vertex", F.least("via", "above").alias("label"), (F.least("via", "above") < F.col("old")).alias("moved")),
            "graph-labels",
        )
        labels = following.select("vertex", "label")
        if following.where("moved").isEmpty():
            return labels
