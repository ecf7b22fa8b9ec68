"""Tables bucketed by order join without a shuffle and give the same figures."""

import re

import pytest

from compare import SF, assert_matches_sql
from marketlens.plans import catalog, marts, revenue
from marketlens.sources.tables import read_marketplace


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    market = read_marketplace(spark, SF)
    location = str(tmp_path_factory.mktemp("bucketed"))
    rows = {r.table_name: (r.buckets, r.rows) for r in catalog.save_bucketed_tables(market, "ml_bucketed", location, 4).collect()}
    assert rows["market_orders"] == (4, market.orders.count()) and rows["customers"] == (None, market.customers.count())
    return catalog.saved_marketplace(spark, "ml_bucketed")


def _shuffled_below(df, tables: str) -> list[str]:
    """Exchanges that lie directly over a scan of one of ``tables``, roll-ups included."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if not re.search(rf"FileScan parquet \S*\.({tables})\[", line):
            continue
        depth = depths[i]
        for above in range(i - 1, -1, -1):
            if depths[above] < depth:
                depth = depths[above]
                if "Join" in lines[above]:
                    break
                if "Exchange" in lines[above]:
                    found.append(lines[above])
    return found


def test_orders_items_and_payments_join_without_a_shuffle(spark, saved):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for large tables
    try:
        gmv = revenue.monthly_gmv(saved)
        assert not _shuffled_below(gmv, "market_orders|order_items|order_payments")
        assert not _shuffled_below(marts.orders_full(saved), "order_items|order_payments|order_reviews")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_matches_sql(gmv, revenue.MONTHLY_GMV_SQL)


def test_saving_again_replaces_the_tables(spark, saved, tmp_path):
    market = read_marketplace(spark, SF)
    market.sellers = market.sellers.limit(3)
    catalog.save_bucketed_tables(market, "ml_bucketed_twice", str(tmp_path), 2)
    market.sellers = market.sellers.limit(1)
    catalog.save_bucketed_tables(market, "ml_bucketed_twice", str(tmp_path), 2)
    assert catalog.saved_marketplace(spark, "ml_bucketed_twice").sellers.count() == 1
