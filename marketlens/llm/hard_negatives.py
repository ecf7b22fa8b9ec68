"""Hard negatives by exact inner products from lookup tables.

Candidates' whole-number components are taken apart into bit planes, and the bits of eight
dimensions in one plane are packed into a byte. For each anchor and eight dimensions a table holds
the sum of the anchor's components for all 256 bytes. A score is then the sum of the table entries
that a candidate's bytes point to, each shifted by its plane.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.session import store

SCALE = 256
#: Every so many-th vector is an anchor.
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least so many hundredths of its positive, and at most as much.
LEAST_PERCENT = 80
#: Anchors and candidates meet in tasks of about so many of each.
ANCHOR_BLOCK = 2_048
CANDIDATE_BLOCK = 65_536
#: So many anchors have their tables at a time, and so many candidates are looked up together.
TABLES = 64
LOOKUPS = 512
#: The numbers 0 to 255 as eight bits each, the lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _eights(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))


def bit_planes(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Bytes by plane, group of eight dimensions and vector; and the least component, which was taken off first."""
    low = int(vectors.min(initial=0))
    raised = _eights((vectors - low).astype(np.uint64))
    planes = range(int(raised.max(initial=0)).bit_length())
    packed = [np.packbits(((raised >> np.uint64(p)) & np.uint64(1)).astype(bool), axis=1, bitorder="little").T for p in planes]
    return np.array(packed, np.uint8).reshape(len(planes), raised.shape[1] // 8, len(vectors)), low


def table_scores(anchors: np.ndarray, planes: np.ndarray, low: int) -> np.ndarray:
    """The inner product of each anchor (rows) with each candidate (columns)."""
    most = int(np.abs(anchors).sum(axis=1).max(initial=0))
    kind = np.int32 if most * max(1 << len(planes), abs(low)) < 1 << 30 else np.int64
    wide = _eights(anchors)
    tables = [np.ascontiguousarray(BITS @ wide[:, g:g + 8].T).astype(kind) for g in range(0, wide.shape[1], 8)]
    scores = np.empty((planes.shape[2], len(anchors)), kind)
    scores[:] = anchors.sum(axis=1) * low
    for at in range(0, len(scores), LOOKUPS):
        part = scores[at:at + LOOKUPS]
        for plane, groups in enumerate(planes[:, :, at:at + LOOKUPS]):
            total = np.zeros_like(part)
            for table, places in zip(tables, groups):
                total += table.take(places, axis=0)
            part += total << plane
    return scores.T.astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``width``."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _width(*sides: pa.Table) -> int:
    return max((int(n) for side in sides for n in side["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)), default=0)


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > top:
        places = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def _scored(anchors: pa.Table, candidates: pa.Table, same_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its row, and scores and ids of the candidates with its label, or of those with another."""
    width = _width(anchors, candidates)
    vectors, labels = _matrix(anchors["vector"], width), anchors["label"].to_numpy()
    planes, low = bit_planes(_matrix(candidates["vector"], width))
    ids, candidate_labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    for label in np.unique(labels):
        chosen = np.flatnonzero((candidate_labels == label) == same_label)
        rows = np.flatnonzero(labels == label)
        for at in range(0, len(rows), TABLES):
            part = rows[at:at + TABLES]
            yield from ((int(row), scores, ids[chosen]) for row, scores in zip(part, table_scores(vectors[part], planes[:, :, chosen], low)))


def _table(columns: list[str], found: list[tuple]) -> pa.Table:
    arrays = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * len(columns)
    return pa.table({name: pa.array(a, pa.int64()) for name, a in zip(columns, arrays)})


def _positives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
    anchor_ids, found = anchors["vec_id"].to_numpy(), []
    for row, scores, ids in _scored(anchors, candidates, same_label=True):
        others = ids != anchor_ids[row]
        scores, ids = scores[others], ids[others]
        chosen = best(scores, ids, POSITIVES)
        found.append((np.full(len(chosen), anchor_ids[row]), ids[chosen], scores[chosen]))
    return _table(["anchor_id", "positive_id", "positive_score"], found)


def _negatives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
    anchor_ids, positives, found = anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist(), []
    for row, scores, ids in _scored(anchors, candidates, same_label=False):
        for positive in positives[row]:
            most = positive["positive_score"]
            near = np.flatnonzero((scores <= most) & (100 * scores >= LEAST_PERCENT * most))
            chosen = near[best(scores[near], ids[near], NEGATIVES)]
            count = len(chosen)
            found.append((np.full(count, anchor_ids[row]), np.full(count, positive["positive_id"]), ids[chosen],
                          np.full(count, most), scores[chosen]))
    return _table(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], found)


def _meet(anchors: DataFrame, candidates: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """``compare`` for each block of anchors with each block of candidates, a task's work a pair."""
    anchor_blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    left = anchors.select("*", own(anchor_blocks).alias("anchor_block"), every(candidate_blocks).alias("candidate_block"))
    right = candidates.select("*", every(anchor_blocks).alias("anchor_block"), own(candidate_blocks).alias("candidate_block"))
    blocks = ("anchor_block", "candidate_block")
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(compare, schema)


def hard_negatives(embeddings: DataFrame, anchor_step: int = ANCHOR_STEP) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has vec_id, label and embedding, whose components x count as floor(256 * x). Anchors are the
    rows whose id ``anchor_step`` divides; their positives are the five other rows of the same label
    with the highest inner products. The negatives of each positive are the first five rows of other
    labels that score between 80 % of it and as much. Ties go to the smaller id. Rows with a null id,
    label or vector and those with null or non-finite components take no part; of rows with one id the
    least counts; shorter vectors count as filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = store(usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                 .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"),
                         F.transform("row.embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")), "vectors")
    anchors = rows.where(F.col("vec_id") % anchor_step == 0)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (_meet(anchors, rows, _positives, "anchor_id long, positive_id long, positive_score long")
                 .withColumn("place", F.row_number().over(first)).where(F.col("place") <= POSITIVES)
                 .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    paired = store(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_meet(paired, rows, _negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
