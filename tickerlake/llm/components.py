"""Connected components of a link table, without sending links or components to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import new_output_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the links (``a``, ``b``).

    Every node takes the smallest label among its neighbours, then the label of its label, until none changes.  Each
    round is written to shared storage, so a lost executor costs no more than the round at hand.
    """
    spark = links.sparkSession
    work = new_output_dir(spark, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))
    turn = 0
    while True:
        labels.write.parquet(f"{work}/{turn}")
        labels = spark.read.parquet(f"{work}/{turn}")
        near = links.join(labels, links.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lowered = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("lowest"))
        moved = lowered.join(jump, "lower").select("node", "component", "lowest")
        turn += 1
        moved.write.parquet(f"{work}/{turn}")
        moved = spark.read.parquet(f"{work}/{turn}")
        if moved.filter("lowest < component").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", F.col("lowest").alias("component"))
        turn += 1
