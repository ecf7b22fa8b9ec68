"""Figures worked out by hand for one small made-up market."""

import pytest

from builders import customer, d, item, make_market, order, payment, product, review, seller
from marketlens.plans import customers, dashboards, delivery, marts, profiling, sellers


@pytest.fixture(scope="module")
def small(spark):
    """Six orders of five people from two states; o2 is ten days late and o3 two, o5 is canceled, o6 on its way."""
    return make_market(
        spark,
        customers=[customer("c1", "ann"), customer("c2", "ann"), customer("c3"), customer("c4", state="RJ"),
                   customer("c5", state="RJ"), customer("c6")],
        sellers=[seller("sel-1"), seller("sel-2", "RJ")],
        products=[product("prod-1"), product("prod-2", "cat_b")],
        orders=[
            order("o1", "c1", purchase="2018-01-01 00:00:00", delivered="2018-01-11 00:00:00", estimated="2018-01-20 00:00:00"),
            order("o2", "c2", purchase="2018-01-02 00:00:00", delivered="2018-01-22 00:00:00", estimated="2018-01-12 00:00:00"),
            order("o3", "c3", purchase="2018-02-01 00:00:00", delivered="2018-02-06 00:00:00", estimated="2018-02-04 00:00:00"),
            order("o4", "c4", purchase="2018-02-02 00:00:00", delivered="2018-02-12 00:00:00", estimated="2018-02-12 00:00:00"),
            order("o5", "c5", "canceled", purchase="2018-02-03 00:00:00"),
            order("o6", "c6", "shipped", purchase="2018-02-04 00:00:00")],
        order_items=[item("o1", 1, price=90, freight=10), item("o2", 1, price=40, freight=10), item("o3", 1, price=40, freight=10),
                     item("o4", 1, "prod-2", "sel-2", 180, 20), item("o5", 1, "prod-2", "sel-2", 60, 10),
                     item("o6", 1, "prod-2", "sel-2", 8, 2)],
        order_payments=[payment("o1", 1, 100, installments=2), payment("o2", 1, 50, "boleto"), payment("o3", 1, 30),
                        payment("o3", 2, 20, "voucher"), payment("o4", 1, 200), payment("o5", 1, 70), payment("o6", 1, 10, "boleto")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o2", 1), review("r3", "o3", 4), review("r4", "o4", 5)],
        geolocation=[("01234", d(-20), d(-40), "city", "SP"), ("01234", d(-20), d(-40), "city", "SP"),
                     ("01234", d(-22), d(-42), "city", "SP"), ("01000", d(-10), d(-30), "city", "SP")])


def rows(df) -> list[tuple]:
    return [tuple(round(v, 6) if isinstance(v, float) else str(v) if hasattr(v, "year") else v for v in r) for r in df.collect()]


def test_profile(small):
    assert rows(profiling.order_status_summary(small)) == [("delivered", 4, 66.67), ("canceled", 1, 16.67), ("shipped", 1, 16.67)]
    assert rows(profiling.date_coverage(small)) == [("2018-01-01", "2018-02-04", 2, 6, 0, 0, 6)]
    assert rows(profiling.customer_id_analysis(small)) == [(6, 6, 5, 1)]
    assert rows(profiling.payment_analysis(small)) == [
        ("credit_card", 4, 400.0, 100.0, 1.3, 57.1), ("boleto", 2, 60.0, 30.0, 1.0, 28.6), ("voucher", 1, 20.0, 20.0, 1.0, 14.3)]
    # SP: 210 over five payments; the canceled order does not count for RJ.
    assert rows(profiling.top_states(small)) == [("SP", 4, 3, 210.0, 42.0), ("RJ", 1, 1, 200.0, 200.0)]


def test_people(small):
    assert rows(customers.order_frequency_distribution(small)) == [(1, 3, 75.0), (2, 1, 25.0)]
    assert rows(customers.customer_retention(small)) == [(4, 3, 1, 25.0, 1.25, 2)]
    assert rows(customers.report_customer_retention(small)) == [(4, 3, 1, 25.0, 1.25)]
    # Tiles (recency, frequency, money): ann 4 1 2, c3 3 2 3, c4 2 3 1, c6 1 4 4.
    segments = [("Recent Customers", 1, 288.0, 2.0, 150.0), ("Potential Loyalists", 2, 258.0, 1.0, 125.0), ("At Risk", 1, 255.0, 1.0, 10.0)]
    assert rows(customers.report_rfm_segments(small)) == segments
    assert rows(customers.report_rfm_segments_days(small)) == segments


def test_order_mart(small):
    row = marts.orders_full(small).where("order_id = 'o3'").first().asDict()
    assert {k: row[k] for k in (
        "order_year", "order_month_num", "order_day_of_week", "total_payment", "payment_installments", "payment_type", "item_count", "total_price",
        "total_freight", "freight_pct", "actual_delivery_days", "promised_delivery_days", "delay_days", "delivery_status", "review_label")} == {
        "order_year": 2018, "order_month_num": 2, "order_day_of_week": 4, "total_payment": 50.0, "payment_installments": 1,
        "payment_type": "credit_card, voucher", "item_count": 1, "total_price": 40.0, "total_freight": 10.0, "freight_pct": 25.0,
        "actual_delivery_days": 5.0, "promised_delivery_days": 3.0, "delay_days": 2.0, "delivery_status": "Late", "review_label": "Satisfied"}


def test_order_dashboards(small):
    mart = marts.orders_full_frame(small)
    assert rows(dashboards.executive_kpis(mart)) == [(480.0, 6, 3.8, 0.333333)]
    assert rows(dashboards.monthly_gmv_line(mart)) == [("2018-01-01", 150.0, 240.0), ("2018-02-01", 330.0, 240.0)]
    assert sorted(rows(dashboards.on_time_by_state(mart))) == [("RJ", 1, 1, 1.0), ("SP", 3, 1, 0.333333)]
    assert rows(dashboards.review_histogram(mart)) == [(None, 2), (1.0, 1), (4.0, 1), (5.0, 2)]
    assert rows(dashboards.delivery_trend(mart)) == [("2018-01-01", 2, 50.0, 0.5), ("2018-02-01", 2, 50.0, 1.0)]
    # The line through (1 day, 10/3 stars) and (0 days, 5 stars).
    assert sorted(rows(dashboards.delay_score_trend(mart))) == [("RJ", 0.0, 5.0, -1.666667, 5.0, 1.0), ("SP", 1.0, 3.333333, -1.666667, 5.0, 1.0)]
    assert rows(dashboards.state_concentration(mart)) == [("SP", 4, 210.0, 51.22, 1.0, 1), ("RJ", 1, 200.0, 48.78, 0.0, 2)]


def test_seller_and_category_dashboards(small):
    mart = marts.seller_metrics_frame(small, min_orders=1)
    assert rows(dashboards.sellers_by_state(mart)) == [("RJ", 1, 180.0, 51.43), ("SP", 1, 170.0, 48.57)]
    assert rows(dashboards.top_sellers(mart)) == [("sel-2", "RJ", 180.0, 5.0, None), ("sel-1", "SP", 170.0, 3.333, None)]
    assert rows(sellers.seller_concentration(small)) == [(1, 1, 180.0, 51.43, 51.43), (2, 1, 170.0, 48.57, 100.0)]
    categories = marts.category_performance_frame(small)
    assert rows(dashboards.top_categories(categories)) == [("cat_b", 188.0), ("cat_a", 170.0)]
    assert sorted(rows(dashboards.category_scores(categories, min_orders=1))) == [("cat_a", 3, 3.333), ("cat_b", 2, 5.0)]


def test_delays_and_places(small):
    assert sorted(rows(delivery.delay_heatmap(small))) == [("RJ", "RJ", 0.0), ("SP", "SP", 1.0)]
    # No punctual order has one star, so there is nothing to compare with.
    assert rows(delivery.one_star_lift(small)) == [(2, 0, 1, 1, None)]
    assert sorted(rows(marts.zip_centroids(small.geolocation))) == [
        ("01000", 1, 1, -10.0, -30.0, "SP"), ("01234", 3, 2, -20.666667, -40.666667, "SP")]


@pytest.mark.parametrize("scoring", ["analysis", "conventional"])
def test_scores_of_all_people_equal_plain_tiles(market, scoring):
    """Fifths of the sorted people, the first ones taking what is left over."""
    people = customers.rfm_people(market).toPandas()
    score = customers.rfm_scores(market, scoring=scoring).toPandas().set_index("customer_unique_id")
    last = people.last_purchase.astype("datetime64[us]").astype("int64").where(people.last_purchase.notna(), 2**62)
    keys = {"r_score": -last if scoring == "analysis" else last.where(people.last_purchase.notna(), -2**62),
            "f_score": people.frequency, "m_score": people.monetary_x}
    for name, key in keys.items():
        order = people.assign(key=key).sort_values(["key", "customer_unique_id"]).customer_unique_id
        size, longer = divmod(len(order), 5)
        tiles = [t + 1 for t in range(5) for _ in range(size + (t < longer))]
        assert score.loc[order, name].tolist() == tiles
