"""Hand-computed boundary cases on tiny made-up marketplaces."""

from pyspark.sql import functions as F

from builders import customer, d, item, make_market, order, payment, product, review, seller
from marketlens.functions.orders import micros_between
from marketlens.plans import customers, dashboards, delivery, marts, revenue, sellers


def test_pair_grain_inflates_gmv(spark):
    # One order; payments 60 and 40; three items with freight 5 each.
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1")],
                    order_payments=[payment("o1", 1, 60), payment("o1", 2, 40)],
                    order_items=[item("o1", i, price=20, freight=5) for i in (1, 2, 3)])
    row = revenue.monthly_gmv(m).collect()[0]
    assert (row.gmv, row.avg_order_value, row.freight_pct) == (300.0, 50.0, 10.0)
    v1 = marts.orders_full(m).collect()[0]
    assert (v1.total_payment, v1.total_freight, v1.item_count) == (100.0, 15.0, 3)
    dedup = revenue.monthly_gmv_dedup(m).collect()[0]
    assert (dedup.gmv, dedup.avg_order_value) == (100.0, 100.0)


def test_reviews_repeat_item_revenue(spark):
    # One item priced 100; reviews 4 and 5.
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1")],
                    products=[product("prod-1")], order_items=[item("o1", 1, price=100)],
                    order_reviews=[review("r1", "o1", 4), review("r2", "o1", 5)])
    row = revenue.category_revenue(m).collect()[0]
    assert row.gross_revenue == 200.0 and row.avg_review_score == 4.5
    v1 = marts.orders_full(m).collect()[0]
    assert v1.review_score == 4.5 and v1.review_label is None
    assert revenue.category_revenue_dedup(m).collect()[0].gross_revenue == 100.0


def test_missing_month_growth_and_average(spark):
    m = make_market(
        spark, customers=[customer("c1"), customer("c2")],
        orders=[order("o1", "c1", purchase="2018-01-05 00:00:00"),
                order("o2", "c2", purchase="2018-03-05 00:00:00")],
        order_payments=[payment("o1", 1, 100), payment("o2", 1, 150)],
        order_items=[item("o1", 1), item("o2", 1)])
    rows = revenue.monthly_gmv(m).collect()
    assert [r.mom_growth_pct for r in rows] == [None, 50.0]
    assert rows[1].rolling_3m_avg_gmv == 125.0


def test_freight_pct_rounds_twice(spark):
    # Freight 12.45 on GMV 100.01: 12.4488 -> 12.45 -> 12.5.
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1")],
                    order_payments=[payment("o1", 1, "100.01")],
                    order_items=[item("o1", 1, freight="12.45")])
    assert revenue.monthly_gmv(m).collect()[0].freight_pct == 12.5


def test_lateness_bucket_edges(spark):
    est = "2018-02-01 00:00:00"
    cases = [("2018-02-01 00:00:00", "On time or early"), ("2018-02-01 00:00:01", "Slightly late (1-3 days)"),
             ("2018-02-04 00:00:00", "Slightly late (1-3 days)"), ("2018-02-04 00:00:01", "Late (4-7 days)"),
             ("2018-02-08 00:00:00", "Late (4-7 days)"), ("2018-02-08 00:00:01", "Very late (>7 days)")]
    df = spark.createDataFrame([(i, dt) for i, (dt, _) in enumerate(cases)], "i int, delivered string")
    delay = micros_between(F.lit(est).cast("timestamp_ntz"), F.col("delivered").cast("timestamp_ntz"))
    got = [r[0] for r in df.orderBy("i").select(delivery.lateness_bucket(delay)).collect()]
    assert got == [label for _, label in cases]


def test_no_estimate_goes_to_last_report_bucket(spark):
    m = make_market(spark, customers=[customer("c1")],
                    orders=[order("o1", "c1", delivered="2018-01-20 00:00:00", estimated=None)],
                    order_reviews=[review("r1", "o1", 5)])
    assert delivery.review_vs_delay(m).count() == 0
    row = delivery.report_review_vs_delay(m).collect()[0]
    assert row.delivery_bucket == "4. Very late (>7 days)"
    assert marts.orders_full(m).collect()[0].delivery_status == "Late"


def test_item_grain_vs_order_grain_on_time(spark):
    # One state; a late order with three items and an on-time order with one.
    m = make_market(
        spark, customers=[customer("c1"), customer("c2")], sellers=[seller("sel-1")],
        orders=[order("late", "c1", delivered="2018-01-25 00:00:00", estimated="2018-01-20 00:00:00"),
                order("ok", "c2", delivered="2018-01-15 00:00:00", estimated="2018-01-20 00:00:00")],
        order_items=[item("late", i) for i in (1, 2, 3)] + [item("ok", 1)])
    assert delivery.delivery_by_state(m).collect()[0].on_time_rate_pct == 25.0
    assert delivery.report_delivery_by_state(m).collect()[0].on_time_rate_pct == 50.0


def test_rfm_presets_invert_scores(spark):
    # Five people strictly ordered; the best is newest, most frequent and highest spending.
    cs, os_, ps = [], [], []
    for k in range(1, 6):
        cs += [customer(f"c{k}-{j}", person=f"person{k}") for j in range(k)]
        for j in range(k):
            oid = f"o{k}-{j}"
            os_.append(order(oid, f"c{k}-{j}", purchase=f"2018-0{k}-0{j + 1} 00:00:00"))
            ps.append(payment(oid, 1, 10 * k))
    m = make_market(spark, customers=cs, orders=os_, order_payments=ps)

    def best(scoring):
        rows = customers.rfm_scores(m, scoring=scoring).collect()
        r = [x for x in rows if x.customer_unique_id == "person5"][0]
        return (r.r_score, r.f_score, r.m_score, r.rfm_segment)

    assert best("analysis") == (1, 5, 5, "At Risk")
    assert best("report") == (1, 1, 1, "Churned")
    assert best("conventional") == (5, 5, 5, "Champions")


def test_seller_without_reviews_gets_best_quality_quartile(spark):
    orders, items, reviews = [], [], []
    for s in range(4):
        for k in range(10):
            oid = f"s{s}o{k}"
            orders.append(order(oid, "c1"))
            items.append(item(oid, 1, seller=f"sel-{s}", price=10 + s))
            if s:
                reviews.append(review(f"r{oid}", oid, 3))
    m = make_market(spark, customers=[customer("c1")], sellers=[seller(f"sel-{s}") for s in range(4)],
                    orders=orders, order_items=items, order_reviews=reviews)
    quartiles = {r.seller_id: r.quality_quartile for r in marts.seller_metrics(m).collect()}
    assert quartiles["sel-0"] == 1


def test_seller_order_thresholds(spark):
    orders, items = [], []
    for s, n in enumerate((4, 5, 9, 10)):
        for k in range(n):
            oid = f"s{s}o{k}"
            orders.append(order(oid, "c1"))
            items.append(item(oid, 1, seller=f"sel-{s}"))
    m = make_market(spark, customers=[customer("c1")], sellers=[seller(f"sel-{s}") for s in range(4)],
                    orders=orders, order_items=items)
    assert marts.seller_metrics(m).count() == 3
    assert sellers.seller_ranking(m).count() == 1


def test_category_names(spark):
    m = make_market(
        spark, customers=[customer("c1")], orders=[order("o1", "c1")],
        products=[product("p1", "traduzido"), product("p2", "sem_traducao"), product("p3", None)],
        category_translation=[("traduzido", "translated")],
        order_items=[item("o1", 1, "p1"), item("o1", 2, "p2"), item("o1", 3, "p3")])
    names = {r.category for r in revenue.category_revenue(m).collect()}
    assert names == {"translated", "sem_traducao", "Unknown"}


def test_mean_of_ratios_and_bands(spark):
    # (price, freight) = (10, 5), (100, 10), (0, 7): mean of 0.5 and 0.1 is 30%.
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1")],
                    order_items=[item("o1", 1, price=10, freight=5), item("o1", 2, price=100, freight=10),
                                 item("o1", 3, price=0, freight=7)])
    row = revenue.freight_by_state(m).collect()[0]
    assert row.freight_pct_of_price == 30.0 and row.freight_efficiency.startswith("High")
    edge = make_market(spark, customers=[customer("c1", state="AA"), customer("c2", state="BB")],
                       orders=[order("o1", "c1"), order("o2", "c2")],
                       order_items=[item("o1", 1, price=100, freight=25), item("o2", 1, price=100, freight=15)])
    bands = {r.customer_state: r.freight_efficiency for r in revenue.freight_by_state(edge).collect()}
    assert bands == {"AA": "Moderate freight burden", "BB": "Efficient freight (<15% of price)"}


def test_calendar_parts(spark):
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1", purchase="2018-01-07 13:00:00")])
    row = marts.orders_full(m).collect()[0]
    assert row.order_day_of_week == 0 and str(row.order_week) == "2018-01-01" and row.order_hour == 13


def test_geo_weights_match_fanout(spark):
    # One payment of 100; two reviews; three geo points of the customer's zip.
    geo = [("01234", d("-23.5"), d("-46.6"), "c", "SP")] * 3
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1")],
                    order_payments=[payment("o1", 1, 100)],
                    order_reviews=[review("r1", "o1", 4), review("r2", "o1", 5)], geolocation=geo)
    row = marts.geo_orders(m).collect()[0]
    assert row.total_gmv == 600.0 and row.total_orders == 1
    assert marts.geo_orders_centroid(m).collect()[0].total_gmv == 100.0


def test_quadrants_use_mart_means(spark):
    v2 = spark.createDataFrame(
        [("a", 300.0, 4.0), ("b", 300.0, 3.0), ("c", 100.0, 4.0), ("d", 100.0, None)],
        "seller_id string, gross_revenue double, avg_review_score double")
    v2 = v2.withColumn("_revenue2", F.col("gross_revenue").cast("decimal(30,2)")) \
           .withColumn("_score3", F.col("avg_review_score").cast("decimal(30,3)"))
    got = {r.seller_id: r.quadrant for r in dashboards.seller_quadrants(v2).collect()}
    assert got == {"a": "Champion", "b": "High Revenue, Low Quality", "c": "Rising Star", "d": "At Risk"}


def test_seller_figures_without_fanout(spark):
    # Order a: one line priced 100 with reviews 4 and 5; order b: two lines with one review of 3.
    orders = [order(f"o{k}", "c1") for k in range(10)]
    items = [item("o0", 1, price=100), item("o1", 1, price=10), item("o1", 2, price=10)]
    items += [item(f"o{k}", 1, price=1) for k in range(2, 10)]
    reviews = [review("r1", "o0", 4), review("r2", "o0", 5), review("r3", "o1", 3)]
    m = make_market(spark, customers=[customer("c1")], sellers=[seller("sel-1")], orders=orders,
                    order_items=items, order_reviews=reviews)
    with_fanout = sellers.seller_ranking(m).collect()[0]
    without = sellers.seller_ranking(m, fanout=False).collect()[0]
    assert with_fanout.gross_revenue == 228.0 and without.gross_revenue == 128.0
    # Review rows: (4 + 5) for one line, 3 for each of two lines -> 15 / 4.
    assert with_fanout.avg_review_score == 3.75
    # Each line once with its order's mean: (4.5 + 3 + 3) / 3.
    assert without.avg_review_score == 3.5


def test_planted_constraint_violations(spark):
    from marketlens.plans import quality
    # Made-up rows: a duplicated order key, an item of an unknown order, a score of 6, a NULL price.
    o1 = order("o1", "c1")
    bad_item = ("o-missing", 1, "prod-1", "sel-1", None, None, d(1))
    m = make_market(spark, customers=[customer("c1")], sellers=[seller("sel-1")], products=[product("prod-1")],
                    orders=[o1, o1], order_items=[item("o1", 1), bad_item],
                    order_reviews=[review("r1", "o1", 6)])
    keys = {r.table_name: r for r in quality.check_keys(m).collect()}
    assert (keys["market_orders"].duplicated_values, keys["market_orders"].extra_rows) == (1, 1)
    refs = {(r.child_table, r.child_column): r.orphan_rows for r in quality.check_references(m).collect()}
    assert refs[("order_items", "order_id")] == 1
    cols = {(r.table_name, r.column_name, r.rule): r.violations for r in quality.check_columns(m).collect()}
    assert cols[("order_reviews", "review_score", "range")] == 1
    assert cols[("order_items", "price", "not_null")] == 1
