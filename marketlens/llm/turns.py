"""Turns of conversations in order, spread evenly over tasks, and digests of their texts in that order."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import store


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place`` for each row of ``turns``; ``place`` rises with conversation and turn.

    Null turns come first; rows of one turn go by role and text. Tasks hold ranges of that order,
    so the longest conversation is spread over many of them.
    """
    order = ["conv_id", "turn", "role"]
    rows = turns.select(*order, "text").repartitionByRange(*order, F.substring("text", 1, 32))
    return store(rows.sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id()), "turns")


def conversation_digests(parts: DataFrame, order: str, sums: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """``conv_id``, the total of each column of ``sums``, and the SHA-256 of each column of ``texts`` joined in ``order``.

    A digest needs its conversation's texts one after another; they pass through one task a
    row at a time and are never held together. Null texts count as empty.
    """
    def fold(batches):
        conversation, totals, hashes = None, None, []

        def row():
            columns = [[conversation], *([t] for t in totals), *([h.hexdigest()] for h in hashes)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            done = []
            columns = [batch.column(n).to_pylist() for n in names]
            for conv_id, *values in zip(*columns):
                if totals is None or conv_id != conversation:
                    if totals is not None:
                        done.append(row())
                    conversation, totals, hashes = conv_id, [0] * len(sums), [hashlib.sha256() for _ in texts]
                totals = [t + (v or 0) for t, v in zip(totals, values)]
                for digest, text in zip(hashes, values[len(sums):]):
                    digest.update(text or b"")
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
        if totals is not None:
            yield row()

    names = ["conv_id", *sums, *texts]
    kinds = [pa.int64()] * (1 + len(sums)) + [pa.string()] * len(texts)
    rows = parts.select(F.col("conv_id").cast("long").alias("conv_id"), F.col(order).alias("_order"), *(F.col(s).cast("long").alias(s) for s in sums),
                        *(F.col(t).cast("binary").alias(t) for t in texts))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "_order")
            .mapInArrow(fold, ", ".join([f"{n} long" for n in names[:1 + len(sums)]] + [f"{t} string" for t in texts])))
