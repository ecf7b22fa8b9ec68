"""Exact top-k inner-product search with two cover trees, one over queries and one over data.

Vectors are dealt to the nearest of a few pivots and then into blocks. Each block of queries
meets each block of data in a task of its own, where both are indexed by a cover tree. Pairs of
tree nodes are visited from the most promising one on; a pair is skipped when its centres and
covering radii show that no vector below the one can enter the worst list of any query below the
other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.llm.tables import read
from marketlens.session import store

TOP = 5
#: Every so many-th vector is a query.
QUERY_STEP = 50
SCALE = 256
PIVOTS = 8
#: Pivots come from at most so many vectors, chosen by a hash of their id.
PIVOT_SAMPLE = 2_000
BLOCK = 4_096
QUERY_BLOCK = 1_024
LEAF = 128
#: A child node's radius is at most its parent's divided by this.
SHRINK = 1.3


@dataclass
class Node:
    """Vectors within ``radius`` of ``centre``; either ``rows`` or ``children``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree over ``vectors``; centres are vectors, and every vector lies within its node's radius."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]]
    radius = float(np.linalg.norm(vectors[rows] - centre, axis=1).max())
    node = Node(centre, radius, rows)
    if len(rows) <= LEAF or radius == 0:
        return node
    left, few = rows, []
    while len(left):
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= radius / SHRINK
        part, left = left[near], left[~near]
        if len(part) < LEAF // 8:
            few.append(part)  # outliers share one node, so that leaves stay worth a matrix product
        else:
            node.children.append(cover_tree(vectors, part))
    if few:
        rest = np.concatenate(few)
        if len(rest) == len(rows):
            return node
        node.children.append(cover_tree(vectors, rest))
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best ``top`` data vectors but itself, ties to smaller ids; -1 pads ids."""
    lowest = np.iinfo(np.int64).min
    scores = np.full((len(queries), top), lowest)
    ids = np.full((len(queries), top), -1, np.int64)
    # Products of integers are exact in doubles below 2 ** 53; larger ones take integer arithmetic.
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    kind = np.float64 if bound < 2 ** 53 else np.int64

    def meet(q: Node, d: Node) -> None:
        found = (queries[q.rows].astype(kind) @ data[d.rows].astype(kind).T).astype(np.int64)
        found[query_ids[q.rows][:, None] == data_ids[d.rows]] = lowest
        both = np.concatenate((scores[q.rows], found), axis=1)
        names = np.concatenate((ids[q.rows], np.broadcast_to(data_ids[d.rows], found.shape)), axis=1)
        names = np.where(both == lowest, -1, names)
        order = np.lexsort((names, -both.astype(np.float64) if kind is np.float64 else ~both), axis=1)[:, :top]
        scores[q.rows] = np.take_along_axis(both, order, axis=1)
        ids[q.rows] = np.take_along_axis(names, order, axis=1)

    def most(q: Node, d: Node) -> float:
        a, b = np.linalg.norm(q.centre), np.linalg.norm(d.centre)
        return float(q.centre @ d.centre + a * d.radius + b * q.radius + q.radius * d.radius) * (1 + 1e-9) + 1e-6

    def visit(q: Node, d: Node) -> None:
        if most(q, d) < scores[q.rows, -1].min():
            return
        if not q.children and not d.children:
            meet(q, d)
        elif d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -most(q, c)):
                visit(q, child)
        else:
            for child in q.children:
                visit(child, d)

    if len(queries) and len(data):
        visit(cover_tree(queries), cover_tree(data))
    return scores, ids


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    return rows


def _compare(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
    width = max((len(v) for side in (queries["query"], data["data"]) for v in side), default=0)
    query_ids = queries["query_id"].to_numpy()
    scores, ids = search(_matrix(queries["query"], width), query_ids, _matrix(data["data"], width), data["data_id"].to_numpy(), TOP)
    real = ids >= 0
    return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": ids[real], "score": scores[real]})


def _pivots(vectors: DataFrame) -> np.ndarray:
    """Pivots far from each other, from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()["vector"]
    rows = _matrix(sample, max(map(len, sample), default=0))
    chosen = [0] if len(rows) else []
    while 0 < len(chosen) < min(PIVOTS, len(rows)):
        chosen.append(int(np.min([np.linalg.norm(rows - rows[c], axis=1) for c in chosen], axis=0).argmax()))
    return rows[chosen]


def nearest_vectors(embeddings: DataFrame, query_step: int = QUERY_STEP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the five highest inner products of each query with other rows.

    ``embeddings`` has vec_id and embedding, whose components x count as floor(256 * x). Queries
    are the rows whose id ``query_step`` divides. Ties go to the smaller id. Null vectors and
    those with null or non-finite components take no part; shorter vectors count as filled up with zeros.
    A query id on several rows is one query, that of its least vector; every row is a candidate for others.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = store(embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
                    .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")), "vectors")
    pivots = _pivots(vectors)

    @F.pandas_udf("int")
    def nearest(column: pd.Series) -> pd.Series:
        rows = _matrix(column, max(pivots.shape[1], max(map(len, column), default=0)))
        wide = np.pad(pivots, ((0, 0), (0, rows.shape[1] - pivots.shape[1])))
        return pd.Series(np.argmin([np.linalg.norm(rows - p, axis=1) for p in wide], axis=0), dtype="int32")

    placed = store(vectors.withColumn("pivot", nearest("vector")), "placed")

    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
        """Rows with the block they are in, a part of a pivot's rows of about ``size``; and all blocks."""
        parts = rows.groupBy("pivot").agg(F.ceil(F.count("*") / size).alias("parts"))
        block = F.struct("pivot", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
        blocks = parts.select(F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                                                    lambda p: F.struct("pivot", p.alias("part")))).alias("block"))
        return rows.join(parts, "pivot").select("vec_id", "vector", block.alias("block")), blocks

    asked = (placed.where(F.col("vec_id") % query_step == 0).groupBy("vec_id")
             .agg(F.min(F.struct("vector", "pivot")).alias("row")).select("vec_id", "row.vector", "row.pivot"))
    queries, query_blocks = dealt(asked, QUERY_BLOCK)
    data, data_blocks = dealt(placed, BLOCK)
    # Blocks are few; each side's vectors are sent once to every block of the other side.
    to_data = data_blocks.agg(F.collect_list("block").alias("others"))
    to_queries = query_blocks.agg(F.collect_list("block").alias("others"))
    left = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                          F.col("block").alias("query_block"), F.explode(to_data.scalar()).alias("data_block"))
    right = data.select(F.col("vec_id").alias("data_id"), F.col("vector").alias("data"),
                        F.explode(to_queries.scalar()).alias("met_by"), F.col("block").alias("own_block"))
    found = (left.groupBy("query_block", "data_block").cogroup(right.groupBy("met_by", "own_block"))
             .applyInPandas(_compare, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours among the stored embeddings."""
    return nearest_vectors(read(spark, folder, "embeddings"))
