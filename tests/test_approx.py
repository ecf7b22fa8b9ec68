"""Approximate queries stay within their allowed error of exact answers."""

import pytest

from compare import ODD, SF, duck_for
from marketlens.plans import customers, delivery
from marketlens.sources.tables import read_marketplace

EXACT_BUYERS = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT c.customer_unique_id) AS buyers
FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status NOT IN ('canceled', 'unavailable') AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

EXACT_QUANTILES = """
WITH d AS (SELECT c.customer_state AS s,
                  (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS v
           FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
             AND o.order_delivered_customer_date IS NOT NULL),
r AS (SELECT s, v, row_number() OVER (PARTITION BY s ORDER BY v) AS k, count(*) OVER (PARTITION BY s) AS n FROM d)
SELECT s, any_value(n) AS n,
       min(v) FILTER (WHERE k >= 0.5 * n) AS p50, min(v) FILTER (WHERE k >= 0.9 * n) AS p90
FROM r GROUP BY s
"""


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
def test_buyers_within_five_percent(spark, folder):
    exact = {r[0]: (r[1], r[2]) for r in duck_for(folder).execute(EXACT_BUYERS).fetchall()}
    got = customers.approx_unique_buyers_by_month(read_marketplace(spark, folder)).collect()
    assert len(got) == len(exact)
    for row in got:
        orders, buyers = exact[row.order_month]
        assert row.orders == orders
        assert abs(row.approx_buyers - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
def test_delivery_quantiles_within_five_percent(spark, folder):
    exact = {r[0]: r[1:] for r in duck_for(folder).execute(EXACT_QUANTILES).fetchall()}
    got = delivery.approx_delivery_quantiles(read_marketplace(spark, folder)).collect()
    assert len(got) == len(exact)
    for row in got:
        n, p50, p90 = exact[row.customer_state]
        assert row.delivered_orders == n
        assert abs(row.p50_delivery_days - p50) <= 0.05 * abs(p50)
        assert abs(row.p90_delivery_days - p90) <= 0.05 * abs(p90)
