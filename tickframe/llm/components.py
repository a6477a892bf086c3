"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import join_hint, written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (long columns
    ``a``, ``b``): (node, component), one row per node that has a link.

    Each round every node takes the smallest component among its neighbours,
    then the component of that component, so a chain of length n needs about
    log n rounds. A round is written to shared storage before the next.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = written(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "components")
    hint = join_hint(labels)
    while True:
        near = both.join(labels.hint(hint), both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        best = labels.join(near.hint(hint), labels.node == near.a).select("node", "component", F.least("component", "near").alias("best"))
        onward = labels.select(F.col("node").alias("step"), F.col("component").alias("onward"))
        moved = best.join(onward.hint(hint), best.best == onward.step, "left").select(
            "node", F.least("best", "onward").alias("component"), (F.least("best", "onward") < F.col("component")).alias("moved")
        )
        moved = written(moved, "components")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
