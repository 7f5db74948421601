"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.answers import materialize, scratch_tables


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node that is linked to a smaller one.

    ``links`` has two columns ``a`` and ``b`` of node ids; ``root`` is the smallest
    node that can be reached. Roots and nodes without links are left out, null ends
    are ignored. Links are rewired to ever smaller neighbours until every component
    is a star around its root: first each node hands its larger neighbours to its
    smallest one, then each node links its smaller neighbours among themselves. The
    number of passes grows with the logarithm of the longest chain. Each pass writes
    its links to the shared folder, so a lost executor costs that pass at most.
    """
    links = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with scratch_tables(links.sparkSession, "component-passes") as write:
        links, before = write(links.distinct(), "links"), None
        while True:
            state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
            if state == before or not state[0]:
                return materialize(links, "components")
            before = state
            both = links.union(links.select("root", "node")).toDF("u", "v")
            least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            larger = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root"))
            larger = larger.distinct()
            least = larger.groupBy("node").agg(F.min("root").alias("m"))
            smaller = larger.join(least, "node").where("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
            links = write(smaller.union(least).distinct(), "links")
