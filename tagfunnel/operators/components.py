"""Connected components of a link table, by contracting the graph round by round."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfunnel.sources.store import work_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; the component is its smallest node.

    Each round points every node at its smallest neighbour if that is smaller,
    follows the pointers one step further, and renames the links by them. The
    smallest node of a component never moves, and the links left shrink fast,
    so long chains and large stars end after a few rounds. Links and pointers
    are written to the shared work folder between rounds, which keeps every
    join splittable by key and survives a lost executor. Self links and NULLs
    link nothing; a node found only in those is not returned.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def both_ways(df: DataFrame) -> DataFrame:
        ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
        return df.where("u <> v").select(ends.alias("e")).select("e.*").distinct()

    edges = stored(both_ways(links.select(F.col(left).alias("u"), F.col(right).alias("v"))), "links-0")
    labels = edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    step = 0
    while not edges.isEmpty():
        step += 1
        nearest = stored(edges.groupBy("u").agg(F.min("v").alias("to")).where("to < u"), f"nearest-{step}")
        further = nearest.select(F.col("u").alias("to"), F.col("to").alias("next"))
        moves = stored(nearest.join(further, "to", "left").select("u", F.coalesce("next", "to").alias("to")),
                       f"moves-{step}")

        def moved(df: DataFrame, column: str) -> DataFrame:
            to = moves.select(F.col("u").alias(column), "to")
            return df.join(to, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")

        edges = stored(both_ways(moved(moved(edges, "u"), "v")), f"links-{step}")
        labels = moved(labels, "component")
    return labels.select("node", "component")
