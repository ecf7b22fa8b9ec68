"""Tables are replaced as a whole or not at all."""

import pytest
from pyspark.sql import functions as F

from marketlens.sources import files
from marketlens.sources.files import write_table


def _rows(spark, path):
    return sorted(r.n for r in spark.read.parquet(path).collect())


def test_failed_write_leaves_the_table(spark, tmp_path):
    path = f"{tmp_path}/t"
    assert write_table(spark.range(3).toDF("n"), path) == 3
    # The last of several tasks fails, after others have written their files.
    broken = spark.range(0, 1000, 1, 8).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception, match="stop"):
        write_table(broken, path)
    assert _rows(spark, path) == [0, 1, 2]
    assert not list(tmp_path.glob("_staged/*"))


def test_failed_switch_puts_the_table_back(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    write_table(spark.range(2).toDF("n"), path)
    switch = files.replace_folder
    monkeypatch.setattr(files, "replace_folder", lambda spark, new, path, aside: switch(spark, new + "-gone", path, aside))
    with pytest.raises(Exception):
        write_table(spark.range(5).toDF("n"), path)
    assert _rows(spark, path) == [0, 1]


def test_a_table_can_be_rewritten_from_itself(spark, tmp_path):
    path = f"{tmp_path}/t"
    write_table(spark.range(4).toDF("n"), path)
    assert write_table(spark.read.parquet(path).where("n > 1"), path) == 2
    assert _rows(spark, path) == [2, 3]
    assert len(list(tmp_path.glob("_replaced/t-*"))) == 1
    assert write_table(spark.range(6).selectExpr("id AS n", "id % 2 AS part"), path, ["part"]) == 6
    assert _rows(spark, path) == [0, 1, 2, 3, 4, 5]
