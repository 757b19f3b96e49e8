"""Connected components of a link table, by repeated large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``root`` (the smallest node reachable).

    ``links`` has two bigint columns, one link per row in any direction; repeated
    links and links of a node to itself change nothing, and nodes without a link
    to another node have no row.  Each step hangs a node's larger neighbours on its
    smallest one, so paths shrink geometrically; the link table never grows, stays
    distributed, and is cut into the checkpoint folder after every step.  So are the smallest neighbours
    before they are joined: only then does Spark split the links of a node that has very many.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(edges.select("v", "u"))
        lowest = stored(both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m")))
        large = stored(both.join(lowest, "x").where("y > x").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct())
        parent = stored(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(parent, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(parent).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
