"""Connected components of graphs that are larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.session import checkpoint_root


def _settled(neighbours: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or a smaller and a larger one."""
    return neighbours.where("smaller > 1 OR (smaller > 0 AND larger > 0)").isEmpty()


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each linked ``node`` can reach.

    ``edges`` has columns ``src`` and ``dst`` of one type that can be ordered; direction,
    repeats, self-links and links with NULL make no difference. Nodes without a link to
    another node are not in the result.

    The links are rewired until every node points at its component's smallest: first each
    node hands its larger neighbours to its smallest one, then its smaller ones. The number
    of rounds grows with the logarithm of the longest chain. Each node's smallest neighbour is
    checkpointed before it is joined back, so that adaptive execution can split the join where
    one node has very many links.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where(F.col("src") != F.col("dst")).where(edges["src"].isNotNull() & edges["dst"].isNotNull())
             .distinct().checkpoint())
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(
            F.min("dst").alias("least"), F.count_if(F.col("dst") < F.col("src")).alias("smaller"),
            F.count_if(F.col("dst") > F.col("src")).alias("larger")).checkpoint()
        if _settled(smallest):
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        links = (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
                 .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct().checkpoint())
        smallest = links.groupBy("src").agg(F.min("dst").alias("least")).checkpoint()
        turned = (links.join(smallest, "src").where(F.col("dst") != F.col("least"))
                  .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        links = turned.unionByName(smallest.withColumnRenamed("least", "dst")).distinct().checkpoint()
