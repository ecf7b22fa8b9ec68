"""Tiles and ranks without funnelling rows into one task.

``Window.orderBy`` with no partition key moves every row to a single task. That is
fine for a few hundred months, states or categories, and wrong for people or
sellers. ``with_ntiles`` counts instead: rows are counted per cell of equal sort
value and equal start of the key, the cells' counts are added up in order, and
each row is numbered within its own cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SORT_VALUE = DecimalType(38, 18)
# Splits each doubling of a sort value into so many bands.
BANDS_PER_DOUBLING = 1024
# Rows with equal sort values are split by so many first characters of the key.
KEY_START = 3


def rising(value: Column, nulls_first: bool = True) -> Column:
    """A sort value that puts small values first."""
    far = F.lit(("-" if nulls_first else "") + "9" * 19).cast(SORT_VALUE)
    return F.coalesce(value.cast(SORT_VALUE), far)


def falling(value: Column, nulls_first: bool = False) -> Column:
    """A sort value that puts large values first."""
    return rising(-value.cast(SORT_VALUE), nulls_first)


def tile_of(position: Column, total: Column, k: int | Column) -> Column:
    """``ntile(k)`` from a 0-based position among ``total`` rows.

    Tiles differ in size by at most one and earlier tiles are the larger ones.
    """
    q = F.floor(total / k).cast("long")
    r = (total % k).cast("long")
    big = r * (q + 1)
    safe_q = F.greatest(q, F.lit(1))
    return F.when(position < big, F.floor(position / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big) / safe_q) + 1).cast("int")


def with_ntiles(df: DataFrame, key: str, tiles: Sequence[tuple[str, int, Column]]) -> DataFrame:
    """Add several ``ntile`` columns, each ``(name, k, sort value)``; ties go by ``key``.

    ``key`` is a unique string column; sort values come from ``rising`` or ``falling``.
    Everything stays lazy. Bands follow the order of sort values and their number does
    not grow with the rows, so only their totals are added up in one task.
    """
    values = F.array(*(F.struct(F.lit(i).alias("_tile"), value.alias("_value")) for i, (_, _, value) in enumerate(tiles)))
    size = F.log2(F.abs("_value").cast("double") + 1)
    rows = (df.select(F.col(key).alias("_key"), F.inline(values))
            .withColumns({"_band": F.signum("_value") * F.floor(size * BANDS_PER_DOUBLING),
                          "_start": F.coalesce(F.substring("_key", 1, KEY_START), F.lit(""))}))
    cells = rows.groupBy("_tile", "_band", "_value", "_start").agg(F.count(F.lit(1)).alias("_n"))
    bands = cells.groupBy("_tile", "_band").agg(F.sum("_n").alias("_n"))
    one_tile = Window.partitionBy("_tile")
    bands = bands.select(
        F.col("_tile").alias("_band_tile"), F.col("_band").alias("_band_of"),
        (F.sum("_n").over(one_tile.orderBy("_band")) - F.col("_n")).alias("_before_band"),
        F.sum("_n").over(one_tile).alias("_total"))
    in_band = Window.partitionBy("_tile", "_band").orderBy("_value", "_start")
    offsets = (cells.withColumn("_before_cell", F.sum("_n").over(in_band) - F.col("_n"))
               .join(bands, (F.col("_tile") == F.col("_band_tile")) & (F.col("_band") == F.col("_band_of")))
               .select("_tile", "_value", "_start", (F.col("_before_band") + F.col("_before_cell")).alias("_offset"), "_total"))
    in_cell = Window.partitionBy("_tile", "_value", "_start").orderBy("_key")
    position = F.col("_offset") + F.row_number().over(in_cell) - 1
    k = F.array(*(F.lit(k) for _, k, _ in tiles))[F.col("_tile")]
    numbered = rows.join(offsets, ["_tile", "_value", "_start"]).select("_key", "_tile", tile_of(position, F.col("_total"), k).alias("_t"))
    found = numbered.groupBy("_key").agg(
        *(F.max(F.when(F.col("_tile") == i, F.col("_t"))).alias(name) for i, (name, _, _) in enumerate(tiles)))
    return df.join(found, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def small_rank(order: Sequence[Column]) -> Column:
    """``rank()`` over a small grouped result (gaps after ties)."""
    return F.rank().over(Window.orderBy(*order))


def small_total(col: Column) -> Column:
    """Sum over the whole of a small grouped result."""
    return F.sum(col).over(Window.partitionBy())
