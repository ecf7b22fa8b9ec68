"""Documents that hold benchmark items, also edited or paraphrased ones.

All word n-grams of the items are looked up in every document, however many items share them;
where one occurs, the words around it are aligned with the whole item by Smith-Waterman local
alignment. An item shorter than an n-gram is looked up whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import store
from marketlens.llm.tokens import shingle_hashes, token_hashes

SEED_WORDS = 4
#: Slots of the filter that finds places worth a lookup; its size does not depend on the data.
FILTER_SLOTS = 1 << 22
MATCH, MISMATCH, GAP = 2, -1, 1
#: A document holds an item if the alignment reaches this share of a full match's score.
MIN_SCORE = 0.5


def _words(text: bytes | None) -> np.ndarray:
    return token_hashes((text or b"").lower())[0]


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's share of a full match's score, and its last word in ``passage``."""
    if not len(item) or not len(passage):
        return 0.0, -1
    ramp = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, -1
    for word in item:
        step = np.maximum(row - GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Gaps along the row: each cell takes the best earlier one less the distance to it.
        row = np.maximum.accumulate(step + ramp) - ramp
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) - 1
    return best / (MATCH * len(item)), end


def _items(batches):
    for batch in batches:
        words = [_words(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("item_id"), pa.array([len(w) for w in words], pa.int32()),
            pa.array([w.tobytes() for w in words], pa.binary()),
            pa.array([np.unique(shingle_hashes(w, SEED_WORDS)).view(np.int64) for w in words], pa.list_(pa.int64())),
        ], ["item_id", "n_words", "item", "seeds"])


def _windows(taken: bytes, reach: int, short: list[int]):
    """Runs of words around the places whose n-gram may be an item's seed.

    Items of ``short`` numbers of words are found whole, so each first place is a run of its own.
    """
    def windows(batches):
        slots = np.unpackbits(np.frombuffer(taken, np.uint8)).astype(bool)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = _words(text)
                for size in short:
                    if size <= len(words):
                        seeds, places = np.unique(shingle_hashes(words, size), return_index=True)
                        for k in np.flatnonzero(slots[(seeds % np.uint64(FILTER_SLOTS)).astype(np.int64)]).tolist():
                            low = int(places[k])
                            rows.append((doc_id, size, low, seeds[k:k + 1].view(np.int64), words[low:low + size].tobytes()))
                if len(words) < SEED_WORDS:
                    continue
                seeds = shingle_hashes(words, SEED_WORDS)
                hits = np.flatnonzero(slots[(seeds % np.uint64(FILTER_SLOTS)).astype(np.int64)])
                if len(hits):
                    for run in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
                        low = max(0, int(run[0]) - reach)
                        part = words[low:int(run[-1]) + SEED_WORDS + reach]
                        rows.append((doc_id, SEED_WORDS, low, np.unique(seeds[run]).view(np.int64), part.tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary()))],
                ["doc_id", "size", "low", "seeds", "passage"])
    return windows


def _match(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The local alignment, left out where too few of the item's words occur for MIN_SCORE."""
    return local_alignment(item, passage) if np.isin(item, passage).sum() >= MIN_SCORE * len(item) else (0.0, -1)


def _score(batches):
    for batch in batches:
        scores = [_match(np.frombuffer(i, np.uint64), np.frombuffer(p, np.uint64))
                  for i, p in zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist())]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("item_id"), pa.array([s for s, _ in scores], pa.float64()),
            pa.array([low + end for low, (_, end) in zip(batch.column("low").to_pylist(), scores)], pa.int64()),
        ], ["doc_id", "item_id", "score", "last_word"])


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, last_word`` for each document (doc_id, text) that holds an item (item_id, text).

    ``score`` is 1 for a verbatim copy; ``last_word`` is where the best match ends. Null and
    empty texts match nothing; rows without an id take no part; repeated rows count once.
    """
    items = store(
        benchmark.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_items, "item_id long, n_words int, item binary, seeds array<long>").where("n_words > 0").distinct(), "items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    # The filter has a fixed number of slots; with very many items it lets more through to the join.
    unsigned = F.col("seed").bitwiseAND(FILTER_SLOTS - 1)
    slots = np.zeros(FILTER_SLOTS, bool)
    slots[[r[0] for r in seeds.select(unsigned).distinct().collect()]] = True
    reach = items.agg(F.coalesce(F.max("n_words"), F.lit(0))).first()[0]
    short = [r[0] for r in items.where(F.col("n_words") < SEED_WORDS).select("n_words").distinct().collect()]

    windows = store(
        documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_windows(np.packbits(slots).tobytes(), reach, short), "doc_id long, size int, low int, seeds array<long>, passage binary"), "windows")
    pairs = (windows.select("doc_id", "size", "low", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("doc_id", "size", "low", "item_id").distinct())
    scored = (pairs.join(windows.drop("seeds"), ["doc_id", "size", "low"]).join(items.drop("seeds"), "item_id")
              .select("doc_id", "item_id", "low", "item", "passage")
              .mapInArrow(_score, "doc_id long, item_id long, score double, last_word long"))
    best = scored.where(F.col("score") >= MIN_SCORE).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "last_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.last_word")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = contaminated_passages(documents, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return documents.join(found, documents["doc_id"] == found["found_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that hold items of the stored benchmark."""
    return contaminated_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
