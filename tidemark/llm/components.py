"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.tables import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it reaches.

    Every pass gives a node the least component among its neighbours, then that
    component's own component, so long chains halve each time. Passes are written
    tables, and neighbours are reduced before they are shuffled."""
    both = materialize(spark, links.select("a", "b").union(links.select("b", "a")).toDF("node", "next").distinct(), "links")
    found = materialize(spark, both.groupBy("node").agg(F.min("next").alias("low")).select(
        "node", F.least("node", "low").alias("component")), "components")
    while True:
        near = both.join(found.toDF("next", "_of_next"), "next").groupBy("node").agg(F.min("_of_next").alias("low"))
        lower = found.join(near, "node").select("node", F.col("component").alias("_old"), F.least("component", "low").alias("_new"))
        jump = lower.select(F.col("node").alias("_new"), F.col("_new").alias("_root"))
        new = materialize(spark, lower.join(jump, "_new").select(
            "node", F.least("_new", "_root").alias("component"), "_old"), "components")
        if new.where("component != _old").isEmpty():
            return new.select("node", "component")
        found = new.select("node", "component")
