"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame, functions as F

from loanbook.llm.storage import stored


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every node of ``links`` with the smallest node it is connected to: ``node``, ``component``.

    Each round a node takes the smallest label among itself, its neighbours and the node that
    its label names, so the number of rounds grows with the logarithm of a chain's length. Labels
    are grouped before they are shuffled, so a node may have any number of links.
    """
    both = stored(links.select(F.explode(F.array(F.struct(F.col(left).alias("node"), F.col(right).alias("other")),
                                                 F.struct(F.col(right).alias("node"), F.col(left).alias("other"))))
                               .alias("link")).select("link.*"), "links-both-ways")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node")
                .agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        moved = stored(labels.join(jump, "component").join(near, "node").select(
            "node", F.least("component", "far", "near").alias("component"),
            (F.least("far", "near") < F.col("component")).alias("changed")), "labels")
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels
