"""Intermediate tables in the shared checkpoint folder, and connected components of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import store


def read(spark, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _ranked(column: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (a, b); a component is named by its smallest id.

    Each pass merges every id into the neighbour of lowest random rank and keeps only links
    between different results, so the links shrink by a constant factor a pass and no
    component is ever gathered in one task.
    """
    edges = store(links.select("a", "b").where("a <> b").distinct(), "links")
    steps = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        step = (ends.groupBy("a").agg(F.min(_ranked("b", len(steps))).alias("low"))
                .select(F.col("a").alias("id"), F.least("low", _ranked("a", len(steps)))["id"].alias("up")))
        steps.append(step := store(step, "merges"))
        edges = store(
            edges.join(step.toDF("a", "up_a"), "a").join(step.toDF("b", "up_b"), "b")
            .select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).where("a <> b").distinct(), "links")
    if not steps:
        return edges.toDF("id", "component")
    labels = steps.pop()
    for step in reversed(steps):
        labels = (step.join(labels.toDF("up", "top"), "up", "left")
                  .select("id", F.coalesce("top", "up").alias("up")))
    labels = store(labels, "labels")
    smallest = labels.groupBy("up").agg(F.min("id").alias("component"))
    return labels.join(smallest, "up").select("id", "component")
