"""BI marts and dashboard datasets against their plain-SQL statements."""

import pytest

from compare import ODD, SF, assert_matches_sql
from marketlens.plans import dashboards as d
from marketlens.plans import delivery, marts
from marketlens.sources.tables import read_marketplace

MART_CASES = [
    (marts.category_performance, marts.CATEGORY_PERFORMANCE_SQL),
    (marts.geo_orders, marts.GEO_ORDERS_SQL),
    (marts.geo_orders_centroid, marts.GEO_ORDERS_CENTROID_SQL),
    (lambda m: marts.zip_centroids(m.geolocation), marts.ZIP_CENTROIDS_SQL),
]

DASH_CASES = [
    ("executive_kpis", lambda m: d.executive_kpis(marts.orders_full_frame(m)), d.EXECUTIVE_KPIS_SQL),
    ("monthly_gmv_line", lambda m: d.monthly_gmv_line(marts.orders_full_frame(m)), d.MONTHLY_GMV_LINE_SQL),
    ("state_map", lambda m: d.state_map(marts.geo_orders(m)), d.STATE_MAP_SQL),
    ("top_categories", lambda m: d.top_categories(marts.category_performance_frame(m)), d.TOP_CATEGORIES_SQL),
    ("on_time_by_state", lambda m: d.on_time_by_state(marts.orders_full_frame(m)), d.ON_TIME_BY_STATE_SQL),
    ("review_histogram", lambda m: d.review_histogram(marts.orders_full_frame(m)), d.REVIEW_HISTOGRAM_SQL),
    ("delay_score_trend", lambda m: d.delay_score_trend(marts.orders_full_frame(m)), d.DELAY_SCORE_TREND_SQL),
    ("category_scores", lambda m: d.category_scores(marts.category_performance_frame(m)), d.CATEGORY_SCORES_SQL),
    ("category_scores_low", lambda m: d.category_scores(marts.category_performance_frame(m), 20),
     d.CATEGORY_SCORES_SQL.replace("> 500", "> 20")),
    ("seller_quadrants", lambda m: d.seller_quadrants(marts.seller_metrics_frame(m)), d.SELLER_QUADRANTS_SQL),
    ("top_sellers", lambda m: d.top_sellers(marts.seller_metrics_frame(m)), d.TOP_SELLERS_SQL),
    ("sellers_by_state", lambda m: d.sellers_by_state(marts.seller_metrics_frame(m)), d.SELLERS_BY_STATE_SQL),
    ("state_concentration", lambda m: d.state_concentration(marts.orders_full_frame(m)),
     d.STATE_CONCENTRATION_SQL),
    ("delivery_trend", lambda m: d.delivery_trend(marts.orders_full_frame(m)), d.DELIVERY_TREND_SQL),
]


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", MART_CASES, ids=["category_performance", "geo_orders", "geo_orders_centroid", "zip_centroids"])
def test_marts(spark, folder, op, sql):
    assert_matches_sql(op(read_marketplace(spark, folder)), sql, folder)


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,op,sql", DASH_CASES, ids=[c[0] for c in DASH_CASES])
def test_dashboards(spark, folder, name, op, sql):
    assert_matches_sql(op(read_marketplace(spark, folder)), sql, folder)


def test_orders_full_one_row_per_order(market):
    v1 = marts.orders_full(market)
    assert v1.count() == v1.select("order_id").distinct().count()


def test_heatmap_wide_matches_long(market):
    long = {(r.seller_state, r.customer_state): r.avg_delay_days
            for r in delivery.delay_heatmap(market).collect()}
    wide = delivery.delay_heatmap_wide(market)
    states = sorted({k[1] for k in long}, key=lambda s: (s is None, s or ""))
    for row in wide.collect():
        values = list(row)
        seller = values[0]
        for customer, value in zip(states, values[1:]):
            assert long.get((seller, customer)) == value
