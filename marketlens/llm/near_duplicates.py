"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every document walks down several independent trees. At each node the tree picks one of the
document's minwise shingles, and the document moves to the child that this shingle names; at
the upper levels it takes two children. Documents that reach the same leaf share a whole path
of minwise shingles and become candidates. Candidate groups are then compared exhaustively on
their full shingle sets, so a reported link is exact; the number of trees sets the recall.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import connected_components, read
from marketlens.session import store
from marketlens.llm.tokens import mix, shingle_hashes, token_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MINWISE = 192
DEPTH = 6
#: Of 150,000 simulated pairs with a similarity of exactly 0.75, 2 shared no leaf; of more similar ones, none.
TREES = 24
#: Levels at which a document takes two children; each tree gives 2 ** len(FORKS) leaves a document.
FORKS = (1, 2)
#: A block of a candidate group holds about so many documents, and so many shingles, at most.
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 1 << 21

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, (MINWISE, 1), dtype=np.uint64) | np.uint64(1)
_MASKS = _random.integers(1, 2**63, (MINWISE, 1), dtype=np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, A-Z lower-cased."""
    return np.unique(shingle_hashes(token_hashes((text or b"").lower())[0], SHINGLE_WORDS))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    low = np.full(MINWISE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, ((shingles[at:at + 2048] ^ _MASKS) * _FACTORS).min(axis=1))
    return low


def _leaves(minwise: np.ndarray) -> np.ndarray:
    """The leaves that documents reach, one row per document, from their minwise shingles."""
    rows = np.arange(len(minwise))[:, None]
    nodes = np.tile(mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(minwise), 1))
    for level in range(DEPTH):
        children = []
        for fork in range(2 if level in FORKS else 1):
            # The choice depends on the node alone, so documents that meet there choose alike.
            pick = mix(nodes + np.uint64(level * 2 + fork + 1))
            children.append(mix(pick ^ minwise[rows, (pick % np.uint64(MINWISE)).astype(np.int64)]))
        nodes = np.concatenate(children, axis=1)
    return nodes


def _sketch(batches):
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        minwise = np.array([_minwise(s) for s in sets], np.uint64).reshape(-1, MINWISE)
        leaves = _leaves(minwise).view(np.int64)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * leaves.shape[1]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaves.ravel())),
        ], ["doc_id", "n_shingles", "digest", "leaves"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set that it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    columns = np.cumsum(shared) - 1
    owners, columns = owners[shared[shingle]], columns[shingle[shared[shingle]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        low, high = np.searchsorted(columns, (at, at + width))
        present = np.zeros((len(sets), min(width, int(columns[-1]) + 1 - at)), np.float32)
        present[owners[low:high], columns[low:high] - at] = 1
        common += present @ present.T
    near = 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - common)
    first = np.full(len(sets), -1)
    for start in range(len(sets)):
        front = np.array([start]) if first[start] < 0 else []
        while len(front):
            first[front] = start
            front = np.flatnonzero(near[front].any(axis=0) & (first < 0))
    return first


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("doc_id")
    ids = group["doc_id"].to_numpy()
    first = linked([shingle_set(t) for t in group["text"]])
    far = first != np.arange(len(ids))
    return pd.DataFrame({"a": ids[far], "b": ids[first[far]]})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (doc_id, text).

    Documents are linked when their sets of distinct five-word shingles have a Jaccard
    similarity of 0.75 or more. Null and empty texts have no shingles and stay alone. A row
    without a doc_id is kept and has no component. Rows that repeat a doc_id are one document
    and share its result. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = store(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest binary, leaves array<long>"), "sketches")
    named = sketches.where("doc_id is not null and n_shingles > 0")
    # Equal sets are one class; only its smallest document takes part in the join.
    classes = store(named.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles")), "classes")
    walks = (named.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.explode("leaves").alias("leaf")))
    hubs = walks.groupBy("leaf").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    candidates = connected_components(
        walks.join(hubs, "leaf").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))

    members = candidates.join(classes.select(F.col("first").alias("id"), "n_shingles"), "id")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    # Each pair of blocks of a group is one comparison, so a large group spreads over many tasks.
    comparisons = (members.join(blocks, "component")
                   .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                   .where("own <> other or blocks = 1")
                   .select("id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = (texts.join(comparisons, F.col("doc_id") == F.col("id"))
             .groupBy("component", "low", "high").applyInPandas(_compare, "a long, b long"))
    components = connected_components(links)

    grouped = classes.join(components, F.col("first") == F.col("id"), "left") \
        .select("digest", F.coalesce("component", "first").alias("class_id"))
    return (sketches.drop("leaves").join(grouped, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each near-duplicate group: that of the smallest doc_id.

    Of rows that repeat a doc_id one stays, whichever their texts. Rows without a doc_id all stay.
    """
    marked = store(near_duplicate_groups(documents).where("doc_id is not null").groupBy(F.col("doc_id").alias("marked_id"))
                   .agg(F.min("kept").alias("stays"), F.count("*").alias("rows")).where("rows > 1 or not stays"), "dropped")
    repeated = marked.where("stays")
    once = documents.join(marked, documents["doc_id"] == marked["marked_id"], "left_anti")
    return once.union(documents.join(repeated, documents["doc_id"] == repeated["marked_id"], "left_semi").dropDuplicates(["doc_id"]))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicate_groups(read(spark, folder, "documents"))
