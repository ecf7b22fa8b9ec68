"""Delivery, seller and customer analyses against their plain-SQL statements."""

import pytest

from compare import ODD, SF, assert_matches_sql
from marketlens.plans import customers, delivery, sellers, marts
from marketlens.sources.tables import read_marketplace

CASES = [
    (delivery.delivery_by_state, delivery.DELIVERY_BY_STATE_SQL),
    (delivery.report_delivery_by_state, delivery.REPORT_DELIVERY_BY_STATE_SQL),
    (delivery.review_vs_delay, delivery.REVIEW_VS_DELAY_SQL),
    (delivery.report_review_vs_delay, delivery.REPORT_REVIEW_VS_DELAY_SQL),
    (delivery.report_review_vs_delay_plain, delivery.REPORT_REVIEW_VS_DELAY_PLAIN_SQL),
    (delivery.one_star_lift, delivery.ONE_STAR_LIFT_SQL),
    (delivery.delay_heatmap, delivery.DELAY_HEATMAP_SQL),
    (sellers.seller_ranking, sellers.SELLER_RANKING_SQL),
    (sellers.report_seller_performance, sellers.REPORT_SELLER_PERFORMANCE_SQL),
    (marts.seller_metrics, sellers.SELLER_METRICS_SQL),
    (sellers.seller_concentration, sellers.SELLER_CONCENTRATION_SQL),
    (customers.order_frequency_distribution, customers.ORDER_FREQUENCY_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, op, sql):
    assert_matches_sql(op(read_marketplace(spark, folder)), sql, folder)


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
def test_heatmap_wide_matches_pivot_sql(spark, folder):
    assert_matches_sql(delivery.delay_heatmap_wide(read_marketplace(spark, folder)),
                       delivery.DELAY_HEATMAP_WIDE_SQL, folder)
