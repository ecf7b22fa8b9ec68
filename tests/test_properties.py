"""Results do not depend on the session time zone or on partitioning, and the
order mart keeps its invariants."""

import pytest
from pyspark.sql import functions as F

from compare import ODD, SF, assert_rows_equal
from marketlens.plans import customers, marts, revenue, sellers
from marketlens.sources.tables import read_marketplace


@pytest.mark.parametrize("op", [revenue.monthly_gmv, marts.orders_full, customers.rfm_scores],
                         ids=["monthly_gmv", "orders_full", "rfm_scores"])
def test_independent_of_session_time_zone(spark, op):
    m = read_marketplace(spark, SF)
    base = [tuple(r) for r in op(m).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = [tuple(r) for r in op(m).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_rows_equal(other, base)


def test_independent_of_partitioning(spark):
    m = read_marketplace(spark, ODD)
    base = [tuple(r) for r in marts.seller_metrics(m).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        other = [tuple(r) for r in marts.seller_metrics(m).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_rows_equal(other, base)


def test_order_mart_invariants(spark):
    v1 = marts.orders_full(read_marketplace(spark, ODD))
    counts = v1.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("order_id").alias("ids"),
                    F.count(F.when(F.col("delivery_status") == "On Time", 1)).alias("on_time"),
                    F.count(F.when(F.col("delivery_status") == "Late", 1)).alias("late")).collect()[0]
    assert counts.n == counts.ids == counts.on_time + counts.late
