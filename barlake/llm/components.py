"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it reaches: (id, component).

    Each round takes the smallest label among a node's neighbours and then the label of that label,
    so the number of rounds grows with the logarithm of the longest chain.  Links and labels stay in
    Spark, and every round is checkpointed.
    """
    both = reliable_checkpoint(links.union(links.select("b", "a")).where("a != b").distinct().toDF("id", "other"))
    labels = reliable_checkpoint(both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("component")))
    while True:
        near = both.join(labels.toDF("other", "label"), "other").groupBy("id").agg(F.min("label").alias("near"))
        closer = labels.join(near, "id").select("id", F.least("component", "near").alias("label"), F.col("component").alias("was"))
        ahead = labels.toDF("label", "ahead")
        moved = reliable_checkpoint(
            closer.join(ahead, "label", "left").select("id", F.least("label", F.coalesce("ahead", "label")).alias("component"), "was")
        )
        labels = moved.drop("was")
        if moved.where("component != was").isEmpty():
            return labels
