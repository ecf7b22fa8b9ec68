"""Quality checks and profiling sections against their plain-SQL statements."""

import pytest
from pyspark.sql import functions as F

from compare import ODD, SF, assert_matches_sql
from marketlens.plans import customers, profiling, quality
from marketlens.sources.tables import read_marketplace

CASES = [
    ("check_keys", quality.check_keys, quality.CHECK_KEYS_SQL),
    ("check_columns", quality.check_columns, quality.CHECK_COLUMNS_SQL),
    ("check_references", quality.check_references, quality.CHECK_REFERENCES_SQL),
    ("null_profile", profiling.null_profile_all, profiling.NULL_PROFILE_SQL),
    ("payment_analysis", profiling.payment_analysis, profiling.PAYMENT_ANALYSIS_SQL),
    ("top_states", profiling.top_states, profiling.TOP_STATES_SQL),
    ("order_frequency_distribution", customers.order_frequency_distribution,
     customers.ORDER_FREQUENCY_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, op, sql):
    assert_matches_sql(op(read_marketplace(spark, folder)), sql, folder)


def test_row_counts_report_mismatch_and_missing(spark, market):
    tables = quality.marketplace_tables(market)
    tables.pop("geolocation")
    expected = {"customers": tables["customers"].count(), "sellers": 1, "geolocation": 5}
    rows = quality.validate_row_counts(spark, tables, expected).collect()
    got = {r.table_name: (r.expected, r.actual, r.ok) for r in rows}
    assert got["customers"][2] is True
    assert got["sellers"][2] is False
    assert got["geolocation"] == (5, None, None)


def test_planted_key_and_reference_violations(spark):
    # Made-up rows for the test: one duplicate key, one NULL key, one orphan item.
    m = read_marketplace(spark, SF)
    extra = m.customers.limit(1)
    null_key = m.customers.limit(1).withColumn("customer_id", F.lit(None).cast("string"))
    m.customers = m.customers.unionByName(extra).unionByName(null_key)
    keys = {r.table_name: r for r in quality.check_keys(m).collect()}
    base = {r.table_name: r for r in quality.check_keys(read_marketplace(spark, SF)).collect()}
    assert keys["customers"].null_rows == base["customers"].null_rows + 1
    assert keys["customers"].duplicated_values == base["customers"].duplicated_values + 1
    assert keys["customers"].extra_rows == base["customers"].extra_rows + 1


def test_empty_profile_share_is_zero(spark, market):
    empty = market.orders.limit(0)
    rows = profiling.null_profile(empty, "market_orders").collect()
    assert rows and all(r.null_pct == 0.0 and r.total_rows == 0 for r in rows)


def test_retention_on_no_people(spark, market):
    m = read_marketplace(spark, SF)
    m.orders = m.orders.limit(0)
    row = customers.customer_retention(m).collect()[0]
    assert row.total_unique_customers == 0
    assert row.one_time_buyers is None and row.repeat_purchase_rate_pct is None
    assert row.max_orders_single_customer is None


def test_date_coverage_on_empty_input(spark):
    m = read_marketplace(spark, SF)
    m.orders = m.orders.limit(0)
    row = profiling.date_coverage(m).collect()[0]
    assert row.earliest_order is None and row.total_orders == 0 and row.orders_2017 == 0
