"""Document quality from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector; a token's word vector is the sum of the
index vectors of its neighbours over the whole corpus. A document is described by the mean and
spread of its tokens' vectors. A two-layer network turns that into a probability, which a
temperature fitted on rows kept out of training calibrates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import store
from marketlens.llm.tokens import WORDS_AND_MARKS, token_hashes

#: Tokens are hashed into so many word vectors of so many dimensions.
BUCKETS = 1 << 14
DIMENSIONS = 32
#: The network learns from at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 400
ACCEPT = 0.3

_random = np.random.default_rng(11)
_INDEX_VECTORS = _random.choice(np.array([-1, 0, 0, 0, 0, 1], np.int8), (BUCKETS, DIMENSIONS))


def _buckets(text: bytes | None) -> np.ndarray:
    return (token_hashes(text, WORDS_AND_MARKS)[0] % np.uint64(BUCKETS)).astype(np.int64)


def _add_contexts(vectors: np.ndarray, tokens: np.ndarray) -> None:
    """Add the index vectors of each token's two neighbours to its word vector."""
    if not len(tokens):
        return
    near = np.zeros((len(tokens), DIMENSIONS), np.float32)
    near[1:] += _INDEX_VECTORS[tokens[:-1]]
    near[:-1] += _INDEX_VECTORS[tokens[1:]]
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    first = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    vectors[tokens[first]] += np.add.reduceat(near[order], first, axis=0)


def _context_sums(batches):
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            tokens = _buckets(text)
            for at in range(0, len(tokens), 1 << 16):
                _add_contexts(vectors, tokens[at:at + (1 << 16)])
    used = np.flatnonzero(vectors.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(pa.array(vectors[used, d], pa.float32()) for d in range(DIMENSIONS))],
        ["bucket", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit-length word vectors from every text; the table's size is fixed by BUCKETS and DIMENSIONS."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    sums = (documents.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(_context_sums, ", ".join(["bucket int", *(f"{n} float" for n in names)]))
            .groupBy("bucket").agg(*(F.sum(n).cast("float").alias(n) for n in names)).toPandas())
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[sums["bucket"].to_numpy()] = sums[names].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def features(text: bytes | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the text's word vectors; zeros for a text without tokens."""
    tokens = _buckets(text)
    if not len(tokens):
        return np.zeros(2 * DIMENSIONS, np.float32)
    used, counts = np.unique(tokens, return_counts=True)
    rows, share = vectors[used], (counts / len(tokens)).astype(np.float32)
    mean = share @ rows
    return np.concatenate((mean, np.sqrt(np.maximum(share @ rows ** 2 - mean ** 2, 0))))


class Network:
    """Two layers, standardised inputs and a temperature; gives the probability of label 1."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        held = np.arange(len(labels)) % 5 == 0
        base = (labels.sum() + 1) / (len(labels) + 2)
        random = np.random.default_rng(3)
        width = rows.shape[1]
        self.centre, self.scale = (rows.mean(axis=0), rows.std(axis=0) + 1e-6) if len(rows) else (np.zeros(width), np.ones(width))
        self.weights = [random.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                        np.zeros((HIDDEN, 1)), np.array([np.log(base / (1 - base))])]
        self.temperature = 1.0
        if len(np.unique(labels[~held])) == 2:
            self._fit(rows[~held], labels[~held])
            grid = np.geomspace(0.25, 8, 41)
            logits = self._logits(rows[held])
            losses = [np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean() for t in grid]
            self.temperature = float(grid[int(np.argmin(losses))])

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.tanh((rows - self.centre) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def _fit(self, rows: np.ndarray, labels: np.ndarray) -> None:
        x, y = (rows - self.centre) / self.scale, labels[:, None].astype(float)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, EPOCHS + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - y) / len(y)
            back = error @ w2.T * (1 - hidden ** 2)
            slopes = [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(axis=0)]
            for k, g in enumerate(slopes):  # Adam
                m, v = moments[k]
                moments[k] = m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                self.weights[k] = self.weights[k] - 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._logits(rows) / self.temperature))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame):
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality); returns a function from text column to score column."""
    vectors = word_vectors(documents)
    sample = (labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).toDF("labelled_id", "quality"))

    def described(batches):
        for batch in batches:
            rows = [features(t, vectors) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("labelled_id"), batch.column("quality"),
                pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())], ["labelled_id", "quality", "features"])

    # The sample has at most TRAINING_ROWS rows of two numbers, so it may go to every executor.
    rows = (documents.select(F.col("doc_id").alias("text_id"), F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(store(sample, "labels")), F.col("text_id") == F.col("labelled_id"))
            .select("labelled_id", F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(described, "labelled_id long, quality int, features binary")
            .dropDuplicates(["labelled_id"]).toPandas().sort_values("labelled_id"))
    inputs = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, 2 * DIMENSIONS)
    network = Network(inputs.astype(float), rows["quality"].to_numpy())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        described = np.array([features(t, vectors) for t in texts.to_pylist()], float).reshape(-1, 2 * DIMENSIONS)
        return pa.array(network.probability(described), pa.float64())

    return lambda text: score(text.cast("binary"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    ``score`` is the probability that the text deserves label 1; ``predicted`` is 1 from 0.3 on.
    Null and empty texts get the score of a text without words. Without labels of both kinds,
    all get the share of label 1 (one half without any). Rows with a null doc_id are scored
    too; repeated rows each get their row.
    """
    score = quality_model(documents, labels)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that the quality model accepts."""
    return documents.where(quality_model(documents, labels)(documents["text"]) >= ACCEPT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the stored documents, learnt from the stored labels."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
