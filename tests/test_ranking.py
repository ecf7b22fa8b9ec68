"""The distributed tile operator equals the built-in single-task window."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import falling, rising, tile_of, with_ntiles


@pytest.mark.parametrize("rows", [0, 1, 10, 211])
@pytest.mark.parametrize("k", [4, 5])
def test_tiles_match_window(spark, rows, k):
    df = spark.range(0, rows).repartition(3).select(
        F.lpad(F.col("id").cast("string"), 5, "0").alias("key"),
        F.when(F.col("id") % 11 > 0, (F.col("id") % 7 - 3) * 1.25).alias("v"), F.lit(1).alias("same"))
    ours = with_ntiles(df, "key", [("a", k, falling(F.col("v"), nulls_first=True)), ("b", 4, rising(F.col("v"))),
                                   ("c", k, rising(F.col("same")))])
    want = df.select("key", F.ntile(k).over(Window.orderBy(F.col("v").desc_nulls_first(), "key")).alias("a"),
                     F.ntile(4).over(Window.orderBy(F.col("v").asc_nulls_first(), "key")).alias("b"),
                     F.ntile(k).over(Window.orderBy("key")).alias("c"))
    assert sorted(ours.select("key", "a", "b", "c").collect()) == sorted(want.collect())


@settings(max_examples=40, deadline=None)
@given(n=st.integers(min_value=0, max_value=60), k=st.integers(min_value=1, max_value=12))
def test_tile_formula_sizes(spark, n, k):
    # Position -> tile formula alone, checked against the definition of ntile.
    q, r = divmod(n, k)
    expected = []
    for t in range(k):
        expected += [t + 1] * (q + (1 if t < r else 0))
    rows = spark.range(0, n).select(tile_of(F.col("id"), F.lit(n), k).alias("t")).orderBy("id").collect() \
        if n else []
    assert [row.t for row in rows] == expected[:n]
