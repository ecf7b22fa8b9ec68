"""Seller analyses: ranking with revenue/quality quartiles, the seller mart, and
revenue concentration by seller decile.

Seller figures are defined at the item x review grain: each item line of a
delivered order is repeated once per review of the order. Item lines are first
rolled up per (seller, order) together with the order's review counts, then per
seller; the seller table is joined after aggregation. A seller that carries a
tenth of all lines is just one more partial aggregate. Quartiles over sellers use
the distributed tile operator, not a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import dec, mean, mean_days, pct, rounded
from ..functions.orders import fulfilment_micros, is_delivered
from ..functions.sqltext import cents, micros, rdays, rdiv, rmoney, rpct
from ..operators.ranking import falling, small_rank, small_total, with_ntiles
from ..operators.rollups import reviews_by_order

# Seller segment labels by (revenue, quality) quartile.
CHAMPION = "Champion"
HIGH_REV_LOW_QUALITY = "High Revenue Low Quality"
RISING_STAR = "Rising Star"
AT_RISK = "At Risk"
AVERAGE = "Average"


def seller_review_grain(m, with_people: bool = False, fanout: bool = True) -> DataFrame:
    """Per seller: totals over its item lines of delivered orders, each line
    repeated per review of the order (once if the order has none).

    With ``with_people`` the order's customer must exist and distinct people
    (``customer_unique_id``) are counted; otherwise distinct ``customer_id``.
    With ``fanout=False`` each line counts once and carries its order's mean score.
    """
    orders = m.orders.where(is_delivered()).select(
        "order_id", "customer_id", fulfilment_micros().alias("fulfil_us"))
    if with_people:
        orders = (orders.join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
                  .withColumnRenamed("customer_unique_id", "buyer"))
    else:
        orders = orders.withColumn("buyer", F.col("customer_id"))
    # Join on order_id first: the roll-up per (order, seller) then reuses that
    # partitioning (no shuffle of its own), and so does the review roll-up join.
    per_order = (m.order_items.select("order_id", "seller_id", "price")
                 .join(orders, "order_id")
                 .groupBy("order_id", "seller_id", "buyer", "fulfil_us").agg(
                     F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price_sum"))
                 .join(reviews_by_order(m.order_reviews), "order_id", "left"))
    if fanout:
        w = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
        score_sum = F.col("lines") * F.coalesce(F.col("score_sum"), F.lit(0))
        score_n = F.col("lines") * F.coalesce(F.col("score_n"), F.lit(0))
    else:
        w = F.lit(1)
        order_mean = F.try_divide(dec(F.col("score_sum"), 20, 0), dec(F.col("score_n"), 20, 0))
        score_sum = F.col("lines") * order_mean
        score_n = F.when(order_mean.isNotNull(), F.col("lines")).otherwise(0)
    rows = F.col("lines") * w
    f = F.col("fulfil_us")
    # One row per (seller, order), so counting rows counts the seller's orders.
    g = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("buyer").alias("unique_customers"),
        dec(F.sum(F.col("price_sum") * w), 30, 2).alias("revenue"),
        F.sum(rows).alias("rows"),
        F.sum(score_sum).alias("score_sum"),
        F.sum(score_n).alias("score_n"),
        F.sum(F.col("lines") * F.coalesce(F.col("review_rows"), F.lit(0))).alias("review_count"),
        F.sum(F.when(f.isNotNull(), dec(f, 20, 0) * rows)).alias("fulfil_sum"),
        F.sum(F.when(f.isNotNull(), rows)).alias("fulfil_n"),
    )
    sellers = m.sellers.select("seller_id", "seller_state", "seller_city")
    return g.join(sellers, "seller_id")


def _seller_figures(g: DataFrame, score_places: int = 3) -> DataFrame:
    return g.select(
        "seller_id", "seller_state", "seller_city",
        F.col("total_orders").cast("long"),
        F.col("unique_customers").cast("long"),
        rounded(F.col("revenue"), 2).alias("gross_revenue"),
        mean(F.col("revenue"), F.col("rows"), 2, scale=2).alias("avg_item_price"),
        rounded(F.try_divide(dec(F.col("score_sum"), 38, 18), dec(F.col("score_n"), 20, 0)), score_places)
        .alias("avg_review_score"),
        mean_days(F.col("fulfil_sum"), F.col("fulfil_n"), 1).alias("avg_fulfillment_days"),
        F.col("review_count").cast("long"),
        F.col("revenue").alias("_revenue"),
        F.try_divide(dec(F.col("score_sum"), 38, 18), dec(F.col("score_n"), 20, 0)).alias("_score"),
    )


def _segment(rq, qq):
    return (F.when((rq == 1) & (qq == 1), CHAMPION)
            .when((rq == 1) & (qq >= 3), HIGH_REV_LOW_QUALITY)
            .when((rq >= 3) & (qq == 1), RISING_STAR)
            .when((rq >= 3) & (qq >= 3), AT_RISK)
            .otherwise(AVERAGE))


def seller_ranking(m, min_orders: int = 10, limit: int = 50, fanout: bool = True) -> DataFrame:
    """Top sellers by revenue among those with ``min_orders`` delivered orders,
    segmented by revenue and review-score quartiles (1 is best).

    Quartiles sort the rounded figures, a missing score first, ties by seller id.
    The revenue rank is computed on the top ``limit`` rows only: every seller with
    more revenue than a listed one is itself listed, so the rank is the global one.
    """
    s = _seller_figures(seller_review_grain(m, fanout=fanout)).where(F.col("total_orders") >= min_orders)
    s = with_ntiles(s, "seller_id", [("revenue_quartile", 4, falling(F.col("gross_revenue"))),
                                     ("quality_quartile", 4, falling(F.col("avg_review_score"), nulls_first=True))])
    top = s.orderBy(F.col("gross_revenue").desc(), "seller_id").limit(limit)
    out = top.select(
        small_rank([F.col("gross_revenue").desc()]).alias("revenue_rank"),
        "seller_id", "seller_state", "total_orders", "unique_customers", "gross_revenue",
        "avg_item_price", "avg_review_score", "avg_fulfillment_days",
        _segment(F.col("revenue_quartile"), F.col("quality_quartile")).alias("seller_segment"),
        "review_count",
        pct(F.col("review_count"), F.col("total_orders"), 1).alias("review_rate_pct"),
    )
    return out.orderBy("revenue_rank", "seller_id")


def report_seller_performance(m, min_orders: int = 10, limit: int = 50) -> DataFrame:
    """Top sellers by rounded revenue among those with ``min_orders`` delivered orders."""
    s = _seller_figures(seller_review_grain(m)).where(F.col("total_orders") >= min_orders)
    return (s.orderBy(F.col("gross_revenue").desc(), "seller_id").limit(limit)
            .select("seller_id", "seller_state", "total_orders", "gross_revenue", "avg_item_price",
                    "avg_review_score", "avg_fulfillment_days"))


def seller_concentration(m, tiles: int = 10) -> DataFrame:
    """Share of delivered item revenue held by each revenue tile of sellers
    (tile 1 holds the top sellers)."""
    delivered = m.orders.where(is_delivered()).select("order_id")
    per_seller = (m.order_items.select("order_id", "seller_id", "price")
                  .join(delivered, "order_id")
                  .groupBy("seller_id").agg(dec(F.sum("price"), 30, 2).alias("revenue")))
    tiled = with_ntiles(per_seller, "seller_id", [("tile", tiles, falling(F.col("revenue")))])
    g = tiled.groupBy("tile").agg(F.count(F.lit(1)).alias("sellers"),
                                  dec(F.sum("revenue"), 30, 2).alias("revenue"))
    # One row per tile: small windows.
    cum = F.sum("revenue").over(Window.orderBy("tile").rowsBetween(Window.unboundedPreceding, 0))
    total = small_total(F.col("revenue"))
    return g.select(
        "tile", F.col("sellers").cast("long"),
        rounded(F.col("revenue"), 2).alias("revenue"),
        pct(F.col("revenue"), total, 2, scale=2).alias("revenue_share_pct"),
        pct(cum, total, 2, scale=2).alias("cumulative_share_pct"),
    ).orderBy("tile")


# --------------------------------------------------------------------------- SQL statements

def _seller_rows_sql(with_people: bool) -> str:
    people_join = "JOIN customers c ON c.customer_id = o.customer_id" if with_people else ""
    buyer = "c.customer_unique_id" if with_people else "o.customer_id"
    return f"""
r AS (SELECT s.seller_id, s.seller_state, s.seller_city, o.order_id, {buyer} AS buyer,
             {cents('i.price')} AS price_c, rv.review_score AS score, rv.review_id,
             {micros('o.order_purchase_timestamp', 'o.order_delivered_carrier_date')} AS f
      FROM sellers s JOIN order_items i ON i.seller_id = s.seller_id
      JOIN market_orders o ON o.order_id = i.order_id {people_join}
      LEFT JOIN order_reviews rv ON rv.order_id = o.order_id
      WHERE o.order_status = 'delivered'),
g AS (SELECT seller_id, any_value(seller_state) AS seller_state, any_value(seller_city) AS seller_city,
             count(DISTINCT order_id) AS total_orders, count(DISTINCT buyer) AS unique_customers,
             sum(price_c) AS rev_c, count(*) AS n, sum(score) AS s, count(score) AS sn,
             count(review_id) AS review_count, sum(f) AS f_sum, count(f) AS f_n
      FROM r GROUP BY seller_id)"""


SELLER_RANKING_SQL = f"""
WITH {_seller_rows_sql(False)},
q AS (SELECT *, {rmoney('rev_c', '1', 2)} AS gross_revenue, {rdiv('s', 'sn', 3)} AS avg_review_score
      FROM g WHERE total_orders >= 10),
t AS (SELECT *, ntile(4) OVER (ORDER BY gross_revenue DESC, seller_id) AS rq,
             ntile(4) OVER (ORDER BY avg_review_score DESC NULLS FIRST, seller_id) AS qq,
             CAST(rank() OVER (ORDER BY gross_revenue DESC) AS INTEGER) AS revenue_rank
      FROM q)
SELECT revenue_rank, seller_id, seller_state, total_orders, unique_customers, gross_revenue,
       {rmoney('rev_c', 'n', 2)} AS avg_item_price, avg_review_score,
       {rdays('f_sum', 'f_n', 1)} AS avg_fulfillment_days,
       CASE WHEN rq = 1 AND qq = 1 THEN '{CHAMPION}' WHEN rq = 1 AND qq >= 3 THEN '{HIGH_REV_LOW_QUALITY}'
            WHEN rq >= 3 AND qq = 1 THEN '{RISING_STAR}' WHEN rq >= 3 AND qq >= 3 THEN '{AT_RISK}'
            ELSE '{AVERAGE}' END AS seller_segment,
       review_count, {rpct('review_count', 'total_orders', 1)} AS review_rate_pct
FROM t ORDER BY revenue_rank, seller_id LIMIT 50
"""

REPORT_SELLER_PERFORMANCE_SQL = f"""
WITH {_seller_rows_sql(False)}
SELECT seller_id, seller_state, total_orders, {rmoney('rev_c', '1', 2)} AS gross_revenue,
       {rmoney('rev_c', 'n', 2)} AS avg_item_price, {rdiv('s', 'sn', 3)} AS avg_review_score,
       {rdays('f_sum', 'f_n', 1)} AS avg_fulfillment_days
FROM g WHERE total_orders >= 10 ORDER BY rev_c DESC, seller_id LIMIT 50
"""

SELLER_METRICS_SQL = f"""
WITH {_seller_rows_sql(True)}
SELECT seller_id, seller_state, seller_city, total_orders, unique_customers,
       {rmoney('rev_c', '1', 2)} AS gross_revenue, {rmoney('rev_c', 'n', 2)} AS avg_item_price,
       {rdiv('s', 'sn', 3)} AS avg_review_score, {rdays('f_sum', 'f_n', 1)} AS avg_fulfillment_days,
       CAST(ntile(4) OVER (ORDER BY rev_c DESC, seller_id) AS INTEGER) AS revenue_quartile,
       CAST(ntile(4) OVER (ORDER BY CAST(s AS DOUBLE) / nullif(sn, 0) DESC NULLS FIRST, seller_id)
            AS INTEGER) AS quality_quartile
FROM g WHERE total_orders >= 5
"""

SELLER_CONCENTRATION_SQL = f"""
WITH s AS (SELECT i.seller_id, sum({cents('i.price')}) AS rev_c
           FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
           WHERE o.order_status = 'delivered' GROUP BY i.seller_id),
t AS (SELECT *, ntile(10) OVER (ORDER BY rev_c DESC, seller_id) AS tile FROM s),
g AS (SELECT CAST(tile AS INTEGER) AS tile, count(*) AS sellers, sum(rev_c) AS rev_c FROM t GROUP BY tile),
c AS (SELECT *, sum(rev_c) OVER (ORDER BY tile) AS cum_c, sum(rev_c) OVER () AS all_c FROM g)
SELECT tile, sellers, CAST(rev_c AS DOUBLE) / 100 AS revenue, {rpct('rev_c', 'all_c', 2)} AS revenue_share_pct,
       {rpct('cum_c', 'all_c', 2)} AS cumulative_share_pct
FROM c ORDER BY tile
"""
