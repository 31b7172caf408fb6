"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def _saved(df: DataFrame) -> DataFrame:
    """Written to the shared folder and read back, which cuts the lineage and survives lost executors."""
    path = fresh_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a").toDF("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Links from a node to itself and repeated links do no harm; links with a
    null end are left out.  Every pass hands the smallest neighbour first to
    all larger neighbours and then to all smaller ones, so the distance to the
    smallest node about halves, and each link stays one row whatever a node's
    number of neighbours.
    """
    links = _saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    before = None
    while True:
        # Larger neighbours take the smallest node around.
        around = _both_ways(links)
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        # A node and its smaller neighbours take the smallest of these.
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = _saved(links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(smallest.toDF("a", "b")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        before = state
