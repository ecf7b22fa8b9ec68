"""Mix sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources alike) and 1
(shares as they are), and the results are normalised to weights. The exponent is the lowest
that keeps to a limit on repetition and, if asked for, to a target entropy of the weights.
Every source is dealt into blocks; whole passes over a source's blocks, and a last partial one
that ends within a block, use up its part of the token budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import store

MAX_PASSES = 2.0
BLOCK_DOCUMENTS = 10_000
#: The exponent is found to within 2 ** -STEPS.
STEPS = 16


def _weights_at(sources: DataFrame, total: int, exponent: float, budget: int | None) -> tuple[float, float, float]:
    """Entropy of the weights, most passes over a source, and the sum that normalises the weights."""
    share = F.col("tokens") / F.lit(float(total))
    power = F.pow(share, F.lit(exponent))
    norm, weighted, least, most = sources.agg(F.sum(power), F.sum(power * F.log(share)), F.min(share), F.max(share)).first()
    tokens = budget / total if budget else most ** (1 - exponent) * norm
    return math.log(norm) - exponent * weighted / norm, tokens * least ** (exponent - 1) / norm, norm


def fit_exponent(sources: DataFrame, total: int, max_passes: float, target_entropy: float | None, budget: int | None) -> float:
    """Bisect for the lowest exponent whose weights keep to both limits; 1 if none does."""
    def fits(exponent: float) -> bool:
        entropy, passes, _ = _weights_at(sources, total, exponent, budget)
        return passes <= max_passes and (target_entropy is None or entropy <= target_entropy)

    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(documents: DataFrame, max_passes: float = MAX_PASSES, target_entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """``documents`` (text, source, ...) mixed to weights, with ``mix_weight``, ``mix_pass`` and ``mix_position``.

    Tokens are words between white space. Without a ``budget`` in tokens, the mix is the smallest in which the largest
    source appears whole, so no document is left out and small sources repeat up to
    ``max_passes`` times. ``mix_weight`` is the source's weight; ``mix_pass`` counts the times a
    document has appeared; sorted by ``mix_position``, every stretch of the mix has about the
    target weights. Documents without a source count as one source of their own. Null and empty texts hold no
    tokens and appear in each whole pass. Repeated rows are used like any other. Each whole pass has an order of its
    own within blocks. The three columns of an earlier mix are replaced.
    """
    documents = documents.drop("mix_weight", "mix_pass", "mix_position")
    names = ("source", "hash", "tokens")
    own = documents.withColumns({
        "_mix_source": F.coalesce("source", F.lit("")),
        "_mix_hash": F.xxhash64(*(c for c in ("doc_id", "text") if c in documents.columns)),
        "_mix_tokens": F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")})
    sizes = store(own.select(*(F.col(f"_mix_{n}").alias(n) for n in names)), "sizes")
    sources = store(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    full = sources.where("tokens > 0")
    exponent = fit_exponent(full, total, max_passes, target_entropy, budget) if total else 1.0
    norm, most = (_weights_at(full, total, exponent, budget)[2], full.agg(F.max("tokens")).first()[0]) if total else (1.0, 0)
    weight = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), F.lit(exponent)) / norm
    whole = budget or (total * (most / total) ** (1 - exponent) * norm if total else 0)
    plan = sources.select(
        "source", F.when(F.col("tokens") > 0, weight).otherwise(0.0).alias("weight"), F.col("tokens").alias("size"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"))
    # A share that rounding leaves a hair under a whole pass is a whole pass.
    plan = plan.withColumn("part", F.when(F.col("size") > 0, F.round(F.col("weight") * whole)).otherwise(0).cast("long"))
    plan = plan.withColumn("passes", F.when(F.col("size") > 0, F.floor(F.col("part") / F.col("size"))).otherwise(1))
    block = F.pmod(F.col("hash"), F.col("blocks"))

    # Running token counts: over the blocks of a source, and within the one block where its part ends.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (sizes.join(plan, "source").withColumn("block", block)
              .groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"))
              .withColumn("start", F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0))).join(plan, "source"))
    rest = F.col("part") - F.col("passes") * F.col("size")
    blocks = store(blocks.select("source", "block", "start", "weight", "size", "part", "passes", "blocks",
                                 (rest - F.col("start")).alias("left"), "block_tokens"), "blocks")
    cut = blocks.where("left > 0 and left < block_tokens")
    order = Window.partitionBy("source", "block").orderBy("hash").rangeBetween(Window.unboundedPreceding, 0)
    last = (sizes.join(cut.select("source", "blocks", F.col("block").alias("cut_block"), "left"), "source")
            .where(block == F.col("cut_block")).withColumn("block", block)
            .withColumn("so_far", F.sum("tokens").over(order)).where("so_far <= left")
            .groupBy("source", "block").agg(F.max("hash").alias("last_hash")))
    dealt = blocks.join(last, ["source", "block"], "left").select(
        F.struct("source", "block", "start", "weight", "size", "part", "passes", "left", "block_tokens", "last_hash").alias("_mix"))
    counts = plan.select(F.col("source").alias("_mix_name"), F.col("blocks").alias("_mix_blocks"))
    rows = (own.join(counts, F.col("_mix_source") == F.col("_mix_name"))
            .join(dealt, (F.col("_mix_source") == F.col("_mix.source")) & (F.pmod("_mix_hash", "_mix_blocks") == F.col("_mix.block"))))
    again = (F.col("_mix.left") >= F.col("_mix.block_tokens")) & (F.col("_mix.left") > 0) \
        | (F.col("_mix.left") > 0) & (F.col("_mix_hash") <= F.col("_mix.last_hash"))
    copies = F.col("_mix.passes") + F.coalesce(again, F.lit(False)).cast("long")
    # The last pass may end within a block, at a hash; its order is that of the hashes.
    turn = F.when(F.col("mix_pass") <= F.col("_mix.passes"), F.xxhash64("_mix_hash", "mix_pass")).otherwise(F.col("_mix_hash"))
    position = ((F.col("mix_pass") - 1) * F.col("_mix.size") + F.col("_mix.start")
                + F.col("_mix.block_tokens") * (turn / F.lit(2.0 ** 64) + 0.5)) / F.greatest("_mix.part", F.lit(1))
    return (rows.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), copies))).where("mix_pass > 0")
            .withColumns({"mix_weight": F.col("_mix.weight"), "mix_position": position})
            .select(*(documents[c] for c in documents.columns), "mix_weight", "mix_pass", "mix_position"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents' mix, without their texts."""
    return mix_sources(read(spark, folder, "documents")).drop("text")
