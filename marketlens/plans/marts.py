"""BI marts: one wide row per order, seller figures, category performance and
state figures with map coordinates.

Each mart has a ``*_frame`` form that keeps exact helper columns (decimal sums,
integer microseconds, exact means; their names start with ``_``) for the
dashboard datasets built on it, and a public form with the published columns.

The order mart joins each child roll-up to its order, so it has no fan-out. The
geographic mart is defined at the payment x review x geolocation-point grain; it
is computed from per-order and per-zip roll-ups weighted by the other children's
counts, which gives the same sums without building the product of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import days as to_days
from ..functions.exact import dec, mean, mean_days, pct, rounded
from ..functions.orders import (category_name, day_of_week_sunday0, delay_micros, delivery_micros,
                                is_active, month_start, promised_micros, week_start)
from ..functions.sqltext import cents, micros, rdays, rdiv, rint, rmoney, rpct
from ..operators.ranking import falling, small_total, with_ntiles
from ..operators.rollups import (items_by_order, order_mean_review, payments_by_order, points_by_zip,
                                 reviews_by_order)
from .revenue import category_review_grain
from .sellers import _seller_figures, seller_review_grain

# Labels of a whole mean review score, 5 down to 1.
REVIEW_LABELS = {5: "Very Satisfied", 4: "Satisfied", 3: "Neutral", 2: "Dissatisfied",
                 1: "Very Dissatisfied"}

ORDERS_FULL_COLUMNS = [
    "order_id", "order_status", "order_purchase_timestamp", "order_month", "order_week",
    "order_year", "order_month_num", "order_day_of_week", "order_hour", "customer_id",
    "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix",
    "total_payment", "payment_installments", "payment_type", "item_count", "total_price",
    "total_freight", "freight_pct", "order_estimated_delivery_date", "order_delivered_customer_date",
    "actual_delivery_days", "promised_delivery_days", "delay_days", "delivery_status",
    "review_score", "review_label",
]


# --------------------------------------------------------------------------- orders

def orders_full_frame(m) -> DataFrame:
    """The order mart with exact helper columns ``_payment`` (decimal), ``_delay_us``
    (microseconds) and ``_review_mean`` (decimal mean score)."""
    ts = F.col("order_purchase_timestamp")
    orders = m.orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_estimated_delivery_date", "order_delivered_customer_date",
        delivery_micros().alias("_delivery_us"), promised_micros().alias("_promised_us"),
        delay_micros().alias("_delay_us"))
    people = m.customers.select("customer_id", "customer_unique_id", "customer_city",
                                "customer_state", "customer_zip_code_prefix")
    reviews = reviews_by_order(m.order_reviews).select(
        "order_id", F.try_divide(dec(F.col("score_sum"), 20, 0), dec(F.col("score_n"), 20, 0))
        .alias("_review_mean"))
    # Customers first (the inner join that can drop rows, on narrow rows); then the
    # three roll-ups, all hash-partitioned on order_id, join without reshuffling.
    j = (orders.join(people, "customer_id")
         .join(payments_by_order(m.order_payments), "order_id", "left")
         .join(items_by_order(m.order_items), "order_id", "left")
         .join(reviews, "order_id", "left"))
    mean_score = F.col("_review_mean")
    label = F.when(mean_score == F.floor(mean_score), F.floor(mean_score).cast("int"))
    label_col = F.lit(None).cast("string")
    for score, text in REVIEW_LABELS.items():
        label_col = F.when(label == score, text).otherwise(label_col)
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return j.select(
        "order_id", "order_status", "order_purchase_timestamp",
        month_start(ts).alias("order_month"),
        week_start(ts).alias("order_week"),
        F.year(ts).alias("order_year"),
        F.month(ts).alias("order_month_num"),
        day_of_week_sunday0(ts).alias("order_day_of_week"),
        F.hour(ts).alias("order_hour"),
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix",
        F.col("pay_total").cast("double").alias("total_payment"),
        F.col("pay_installments").alias("payment_installments"),
        F.col("pay_types").alias("payment_type"),
        F.col("item_rows").cast("long").alias("item_count"),
        F.col("item_price").cast("double").alias("total_price"),
        F.col("item_freight").cast("double").alias("total_freight"),
        rounded(F.try_divide(dec(F.col("item_freight"), 22, 2) * 100, dec(F.col("item_price"), 22, 2)), 2)
        .alias("freight_pct"),
        "order_estimated_delivery_date", "order_delivered_customer_date",
        to_days(F.col("_delivery_us")).alias("actual_delivery_days"),
        to_days(F.col("_promised_us")).alias("promised_delivery_days"),
        to_days(F.col("_delay_us")).alias("delay_days"),
        F.when(delivered <= estimated, "On Time").otherwise("Late").alias("delivery_status"),
        mean_score.cast("double").alias("review_score"),
        label_col.alias("review_label"),
        F.col("pay_total").alias("_payment"),
        "_delay_us", "_review_mean",
    )


def orders_full(m) -> DataFrame:
    """One wide row per order (any status, customer on record) with calendar parts,
    customer fields and payment, item, delivery and review roll-ups."""
    return orders_full_frame(m).select(*ORDERS_FULL_COLUMNS)


# --------------------------------------------------------------------------- sellers

SELLER_METRICS_COLUMNS = [
    "seller_id", "seller_state", "seller_city", "total_orders", "unique_customers",
    "gross_revenue", "avg_item_price", "avg_review_score", "avg_fulfillment_days",
    "revenue_quartile", "quality_quartile"]


def seller_metrics_frame(m, min_orders: int = 5, quartiles: bool = True) -> DataFrame:
    """The seller mart with exact rounded revenue ``_revenue2`` and score ``_score3``.

    Quartiles need a global ordering of sellers; readers that do not use them pass
    ``quartiles=False`` and get NULL quartile columns instead.
    """
    s = _seller_figures(seller_review_grain(m, with_people=True)).where(F.col("total_orders") >= min_orders)
    if quartiles:
        s = with_ntiles(s, "seller_id", [("revenue_quartile", 4, falling(F.col("_revenue"))),
                                         ("quality_quartile", 4, falling(F.col("_score"), nulls_first=True))])
    else:
        s = s.withColumns({"revenue_quartile": F.lit(None).cast("int"), "quality_quartile": F.lit(None).cast("int")})
    return s.select(*SELLER_METRICS_COLUMNS,
                    F.round(F.col("_revenue"), 2).alias("_revenue2"),
                    F.round(F.col("_score"), 3).alias("_score3"))


def seller_metrics(m, min_orders: int = 5) -> DataFrame:
    """Seller figures over delivered orders with revenue and quality quartiles, for
    sellers with at least ``min_orders`` orders."""
    return seller_metrics_frame(m, min_orders).select(*SELLER_METRICS_COLUMNS)


# --------------------------------------------------------------------------- categories

CATEGORY_PERFORMANCE_COLUMNS = [
    "category_english", "category_portuguese", "total_orders", "unique_sellers", "gross_revenue",
    "avg_item_price", "avg_freight", "avg_review_score", "revenue_share_pct"]


def category_performance_frame(m) -> DataFrame:
    g = category_review_grain(m, [category_name().alias("category_english"),
                                  F.col("product_category_name").alias("category_portuguese")])
    score = F.try_divide(dec(F.col("score_sum"), 20, 0), dec(F.col("score_n"), 20, 0))
    # One row per category name pair: a small window for the share of the total.
    return g.select(
        "category_english", "category_portuguese",
        F.col("total_orders").cast("long"), F.col("unique_sellers").cast("long"),
        rounded(F.col("revenue"), 2).alias("gross_revenue"),
        mean(F.col("revenue"), F.col("rows"), 2, scale=2).alias("avg_item_price"),
        mean(F.col("freight"), F.col("rows"), 2, scale=2).alias("avg_freight"),
        rounded(score, 3).alias("avg_review_score"),
        pct(F.col("revenue"), small_total(F.col("revenue")), 2, scale=2).alias("revenue_share_pct"),
        F.col("revenue").alias("_revenue"),
        F.round(F.col("revenue"), 2).alias("_revenue2"),
        F.round(score, 3).alias("_score3"),
    )


def category_performance(m) -> DataFrame:
    """All categories by English and original name at the item x review grain,
    sorted by revenue."""
    return (category_performance_frame(m).orderBy(F.col("_revenue").desc())
            .select(*CATEGORY_PERFORMANCE_COLUMNS))


# --------------------------------------------------------------------------- geography

GEO_COLUMNS = ["customer_state", "total_orders", "total_gmv", "avg_order_value", "avg_review_score",
               "avg_delay_days", "state_lat", "state_lng"]


def _active_paid_orders(m) -> DataFrame:
    orders = m.orders.where(is_active()).select("order_id", "customer_id", delay_micros().alias("delay_us"))
    people = m.customers.select("customer_id", "customer_state",
                                F.col("customer_zip_code_prefix").alias("zip"))
    return (orders.join(people, "customer_id")
            .join(payments_by_order(m.order_payments).select("order_id", "pay_rows", "pay_total"), "order_id"))


def geo_orders(m) -> DataFrame:
    """State figures at the payment x review x geolocation-point grain.

    Per order, P payment rows, R = max(review rows, 1) and G = max(points of the
    customer's zip, 1) give P*R*G rows; every sum is weighted accordingly. Orders are
    summed up per state and zip before the zips' points join, so big cities bring one row.
    """
    orders = _active_paid_orders(m).join(reviews_by_order(m.order_reviews), "order_id", "left")
    R = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    P = F.col("pay_rows")
    t = F.col("delay_us")
    # One row per order (order ids are keys): a row count is the order count.
    zips = orders.groupBy("customer_state", "zip").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("pay_total") * R).alias("gmv"),
        F.sum(P * R).alias("rows"),
        F.sum(F.coalesce(F.col("score_sum"), F.lit(0)) * P).alias("score_sum"),
        F.sum(F.coalesce(F.col("score_n"), F.lit(0)) * P).alias("score_n"),
        F.sum(F.when(t.isNotNull(), dec(t, 20, 0) * P * R)).alias("delay_sum"),
        F.sum(F.when(t.isNotNull(), P * R)).alias("delay_n"),
    )
    G = dec(F.greatest(F.coalesce(F.col("geo_rows"), F.lit(0)), F.lit(1)), 10, 0)

    def points(name: str, precision: int = 20, scale: int = 0) -> Column:
        """The sum over all points of the zip; decimals, as it grows with the square of the data."""
        return F.sum(dec(F.col(name), precision, scale) * G).alias(name)

    # Narrow weights keep all 8 coordinate places within 38 digits.
    weight = dec(F.col("rows"), 12, 0)
    g = zips.join(points_by_zip(m.geolocation), "zip", "left").groupBy("customer_state").agg(
        F.sum("orders").alias("total_orders"),
        points("gmv", 27, 2), points("rows"), points("score_sum"), points("score_n"),
        points("delay_sum", 27), points("delay_n"),
        F.sum(F.col("lat_sum") * weight).alias("lat_sum"), F.sum(F.col("lat_n") * weight).alias("lat_n"),
        F.sum(F.col("lng_sum") * weight).alias("lng_sum"), F.sum(F.col("lng_n") * weight).alias("lng_n"),
    )
    return g.select(
        "customer_state",
        F.col("total_orders").cast("long"),
        rounded(F.col("gmv"), 2).alias("total_gmv"),
        mean(F.col("gmv"), F.col("rows"), 2, scale=2).alias("avg_order_value"),
        mean(F.col("score_sum"), F.col("score_n"), 3).alias("avg_review_score"),
        mean_days(F.col("delay_sum"), F.col("delay_n"), 1).alias("avg_delay_days"),
        F.try_divide(F.col("lat_sum").cast("double"), F.col("lat_n").cast("double")).alias("state_lat"),
        F.try_divide(F.col("lng_sum").cast("double"), F.col("lng_n").cast("double")).alias("state_lng"),
    )


def geo_orders_centroid(m) -> DataFrame:
    """State figures without join fan-out: each payment once, the order's mean
    review, and one centroid (plain mean of its points) per zip."""
    zips = points_by_zip(m.geolocation).select(
        "zip",
        F.try_divide(F.col("lat_sum"), dec(F.col("lat_n"), 20, 0)).alias("zip_lat"),
        F.try_divide(F.col("lng_sum"), dec(F.col("lng_n"), 20, 0)).alias("zip_lng"))
    t = F.col("delay_us")
    sums = ["total_orders", "gmv", "score_sum", "score_n", "delay_sum", "delay_n"]
    # One row per order, summed up per state and zip before the centroids join.
    by_zip = (_active_paid_orders(m).join(order_mean_review(m.order_reviews), "order_id", "left")
              .groupBy("customer_state", "zip").agg(
                  F.count(F.lit(1)).alias("total_orders"), F.sum("pay_total").alias("gmv"),
                  F.sum("review_mean").alias("score_sum"), F.count("review_mean").alias("score_n"),
                  F.sum(dec(t, 20, 0)).alias("delay_sum"), F.count(t).alias("delay_n")))
    n = F.col("total_orders")
    g = by_zip.join(zips, "zip", "left").groupBy("customer_state").agg(
        *(F.sum(c).alias(c) for c in sums),
        F.sum(dec(F.col("zip_lat"), 24, 20) * dec(n, 12, 0)).alias("lat_sum"),
        F.sum(F.when(F.col("zip_lat").isNotNull(), n)).alias("lat_n"),
        F.sum(dec(F.col("zip_lng"), 24, 20) * dec(n, 12, 0)).alias("lng_sum"),
        F.sum(F.when(F.col("zip_lng").isNotNull(), n)).alias("lng_n"))
    return g.select(
        "customer_state",
        F.col("total_orders").cast("long"),
        rounded(F.col("gmv"), 2).alias("total_gmv"),
        mean(F.col("gmv"), F.col("total_orders"), 2, scale=2).alias("avg_order_value"),
        rounded(F.try_divide(F.col("score_sum"), dec(F.col("score_n"), 22, 0)), 3).alias("avg_review_score"),
        mean_days(F.col("delay_sum"), F.col("delay_n"), 1).alias("avg_delay_days"),
        F.try_divide(F.col("lat_sum").cast("double"), F.col("lat_n").cast("double")).alias("state_lat"),
        F.try_divide(F.col("lng_sum").cast("double"), F.col("lng_n").cast("double")).alias("state_lng"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: points, distinct points, plain-mean centroid and the
    most frequent state (ties to the smallest)."""
    zip_col = "geolocation_zip_code_prefix"
    lat, lng, state, n = (F.col(c) for c in ("geolocation_lat", "geolocation_lng", "geolocation_state", "n"))
    in_state = Window.partitionBy(zip_col, "geolocation_state")
    points = (geolocation.groupBy(zip_col, state, lat, lng).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("state_n", F.sum("n").over(in_state)))
    g = points.groupBy(zip_col).agg(
        F.sum(n).alias("points"), F.countDistinct(lat, lng).alias("distinct_points"),
        F.sum(lat * dec(n, 12, 0)).alias("lat_sum"), F.sum(F.when(lat.isNotNull(), n)).alias("lat_n"),
        F.sum(lng * dec(n, 12, 0)).alias("lng_sum"), F.sum(F.when(lng.isNotNull(), n)).alias("lng_n"),
        F.min_by(state, F.struct(-F.col("state_n"), state)).alias("state"))
    return g.select(
        zip_col, F.col("points").cast("long"), F.col("distinct_points").cast("long"),
        F.try_divide(F.col("lat_sum").cast("double"), F.col("lat_n").cast("double")).alias("centroid_lat"),
        F.try_divide(F.col("lng_sum").cast("double"), F.col("lng_n").cast("double")).alias("centroid_lng"),
        "state")


# --------------------------------------------------------------------------- SQL statements

_ACTIVE = "order_status NOT IN ('canceled', 'unavailable')"

CATEGORY_PERFORMANCE_SQL = f"""
WITH rv AS (SELECT order_id, count(*) AS review_rows, sum(review_score) AS score_sum,
                   count(review_score) AS score_n FROM order_reviews GROUP BY order_id),
r AS (SELECT coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_english,
             p.product_category_name AS category_portuguese, i.order_id, i.seller_id,
             {cents('i.price')} AS price_c, {cents('i.freight_value')} AS fr_c,
             greatest(coalesce(rv.review_rows, 0), 1) AS w, rv.score_sum, rv.score_n
      FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
      JOIN products p ON p.product_id = i.product_id
      LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
      LEFT JOIN rv ON rv.order_id = i.order_id
      WHERE o.{_ACTIVE}),
g AS (SELECT category_english, category_portuguese, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT seller_id) AS unique_sellers, sum(price_c * w) AS rev_c, sum(fr_c * w) AS fr_c,
             sum(w) AS n, sum(score_sum) AS s, sum(score_n) AS sn
      FROM r GROUP BY category_english, category_portuguese)
SELECT category_english, category_portuguese, total_orders, unique_sellers,
       CAST(rev_c AS DOUBLE) / 100 AS gross_revenue, {rmoney('rev_c', 'n', 2)} AS avg_item_price,
       {rmoney('fr_c', 'n', 2)} AS avg_freight, {rdiv('s', 'sn', 3)} AS avg_review_score,
       {rpct('rev_c', 'sum(rev_c) OVER ()', 2)} AS revenue_share_pct
FROM g ORDER BY rev_c DESC
"""

GEO_ORDERS_SQL = f"""
WITH r AS (SELECT c.customer_state, o.order_id, {cents('pay.payment_value')} AS pay_c, rv.review_score AS score,
                  {micros('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS dl,
                  g.geolocation_lat AS lat, g.geolocation_lng AS lng
           FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
           JOIN order_payments pay ON pay.order_id = o.order_id
           LEFT JOIN order_reviews rv ON rv.order_id = o.order_id
           LEFT JOIN geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
           WHERE o.{_ACTIVE})
SELECT customer_state, count(DISTINCT order_id) AS total_orders, CAST(sum(pay_c) AS DOUBLE) / 100 AS total_gmv,
       {rmoney('sum(pay_c)', 'count(*)', 2)} AS avg_order_value, {rdiv('sum(score)', 'count(score)', 3)} AS avg_review_score,
       {rdays('sum(dl)', 'count(dl)', 1)} AS avg_delay_days,
       CAST(sum(lat) AS DOUBLE) / count(lat) AS state_lat, CAST(sum(lng) AS DOUBLE) / count(lng) AS state_lng
FROM r GROUP BY customer_state
"""

GEO_ORDERS_CENTROID_SQL = f"""
WITH pay AS (SELECT order_id, sum({cents('payment_value')}) AS pay_c FROM order_payments GROUP BY order_id),
rv AS (SELECT order_id, {rint('sum(review_score)', 'count(review_score)', 18)} AS m18
       FROM order_reviews GROUP BY order_id HAVING count(review_score) > 0),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
      FROM geolocation GROUP BY 1),
r AS (SELECT c.customer_state, o.order_id, pay.pay_c, rv.m18, z.lat, z.lng,
             {micros('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS dl
      FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
      JOIN pay ON pay.order_id = o.order_id LEFT JOIN rv ON rv.order_id = o.order_id
      LEFT JOIN z ON z.zip = c.customer_zip_code_prefix
      WHERE o.{_ACTIVE})
SELECT customer_state, count(DISTINCT order_id) AS total_orders, CAST(sum(pay_c) AS DOUBLE) / 100 AS total_gmv,
       {rmoney('sum(pay_c)', 'count(DISTINCT order_id)', 2)} AS avg_order_value,
       {rdiv('sum(m18)', 'CAST(count(m18) AS HUGEINT) * 1000000000000000000', 3)} AS avg_review_score,
       {rdays('sum(dl)', 'count(dl)', 1)} AS avg_delay_days,
       CAST(avg(lat) AS DOUBLE) AS state_lat, CAST(avg(lng) AS DOUBLE) AS state_lng
FROM r GROUP BY customer_state
"""

ZIP_CENTROIDS_SQL = """
WITH s AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, count(*) AS n
           FROM geolocation GROUP BY 1, 2),
top AS (SELECT zip, arg_min(state, (-n, state)) AS state FROM s GROUP BY zip)
SELECT g.geolocation_zip_code_prefix, count(*) AS points,
       count(DISTINCT (g.geolocation_lat, g.geolocation_lng)) AS distinct_points,
       CAST(sum(g.geolocation_lat) AS DOUBLE) / count(g.geolocation_lat) AS centroid_lat,
       CAST(sum(g.geolocation_lng) AS DOUBLE) / count(g.geolocation_lng) AS centroid_lng,
       any_value(top.state) AS state
FROM geolocation g JOIN top ON top.zip = g.geolocation_zip_code_prefix
GROUP BY g.geolocation_zip_code_prefix
"""
