"""Dashboard datasets: the tables behind each chart, computed from the marts.

Each function takes the mart frames (see ``marts``) so that one extract can build
the marts once and derive every dataset from them. Results are per state, month,
category, score or seller; windows here run over those small grouped results,
except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import dec, mean_days, pct, rounded
from ..functions.orders import is_active, is_delivered
from ..functions.sqltext import rdays, rdiv, rint, rpct
from ..operators.ranking import small_rank, small_total
from .marts import CATEGORY_PERFORMANCE_SQL, GEO_ORDERS_SQL
from .sellers import _seller_rows_sql

ON_TIME = "On Time"


def executive_kpis(v1: DataFrame) -> DataFrame:
    """One row: total paid, orders, mean order review (1 place) and on-time share
    over all orders (undelivered orders count as not on time)."""
    return v1.agg(
        F.sum("_payment").cast("double").alias("total_gmv"),
        F.countDistinct("order_id").alias("total_orders"),
        rounded(F.try_divide(F.sum("_review_mean"), dec(F.count("_review_mean"), 22, 0)), 1)
        .alias("avg_review_score"),
        F.try_divide(F.count(F.when(F.col("delivery_status") == ON_TIME, 1)).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("on_time_rate"),
    ).select("total_gmv", F.col("total_orders").cast("long"), "avg_review_score", "on_time_rate")


def monthly_gmv_line(v1: DataFrame) -> DataFrame:
    """Total paid per purchase month with the mean of the monthly totals."""
    g = (v1.where(F.col("order_purchase_timestamp").isNotNull())
         .groupBy("order_month").agg(F.sum("_payment").alias("gmv")))
    overall = F.try_divide(small_total(F.col("gmv")), dec(F.count("gmv").over(Window.partitionBy()), 22, 0))
    return g.select("order_month", F.col("gmv").cast("double").alias("gmv"),
                    overall.cast("double").alias("avg_monthly_gmv")).orderBy("order_month")


def state_map(v4: DataFrame) -> DataFrame:
    """Map points per state from the geographic mart."""
    return v4.select("customer_state", "state_lat", "state_lng", "total_gmv", "total_orders")


def top_categories(v3: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` English category names by the mart's rounded revenue."""
    g = v3.groupBy("category_english").agg(F.sum("_revenue2").alias("rev"))
    return (g.orderBy(F.col("rev").desc(), "category_english").limit(n)
            .select("category_english", F.col("rev").cast("double").alias("gross_revenue")))


def on_time_by_state(v1: DataFrame) -> DataFrame:
    """On-time share of delivered orders per customer state, worst first."""
    g = v1.where(is_delivered()).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("delivery_status") == ON_TIME, 1)).alias("on_time_orders"))
    return g.select(
        "customer_state", F.col("delivered_orders").cast("long"), F.col("on_time_orders").cast("long"),
        (F.col("on_time_orders").cast("double") / F.col("delivered_orders").cast("double")).alias("on_time_rate"),
    ).orderBy("on_time_rate", "customer_state")


def review_histogram(v1: DataFrame) -> DataFrame:
    """Orders per order-level mean score; fractional means and NULL are groups too."""
    g = v1.groupBy("_review_mean").agg(F.count(F.lit(1)).alias("orders"))
    return g.select(F.col("_review_mean").cast("double").alias("review_score"),
                    F.col("orders").cast("long")).orderBy(F.col("review_score").asc_nulls_first())


def delay_score_trend(v1: DataFrame) -> DataFrame:
    """Mean delay and mean order score per state, with an unweighted least-squares
    line of score on delay across states (repeated on every row)."""
    g = v1.groupBy("customer_state").agg(
        F.try_divide(F.sum(dec(F.col("_delay_us"), 20, 0)).cast("double"),
                     F.count("_delay_us").cast("double") * 86_400_000_000.0).alias("avg_delay_days"),
        F.try_divide(F.sum("_review_mean"), dec(F.count("_review_mean"), 22, 0)).cast("double")
        .alias("avg_review_score"))
    both = F.col("avg_delay_days").isNotNull() & F.col("avg_review_score").isNotNull()
    x = F.when(both, F.col("avg_delay_days"))
    y = F.when(both, F.col("avg_review_score"))
    every = Window.partitionBy()  # one row per state: a small window
    n = F.count(x).over(every)
    var_x = F.var_pop(x).over(every)
    fit_ok = (n >= 2) & (var_x > 0)
    return g.select(
        "customer_state", "avg_delay_days", "avg_review_score",
        F.when(fit_ok, F.regr_slope(y, x).over(every)).alias("slope"),
        F.when(fit_ok, F.regr_intercept(y, x).over(every)).alias("intercept"),
        F.when(fit_ok, F.regr_r2(y, x).over(every)).alias("r2"),
    )


def category_scores(v3: DataFrame, min_orders: int = 500) -> DataFrame:
    """Mean review score of categories with more than ``min_orders`` orders, lowest first."""
    g = v3.groupBy("category_english").agg(
        F.sum("total_orders").alias("total_orders"),
        F.try_divide(F.sum("_score3"), dec(F.count("_score3"), 22, 0)).alias("score"))
    return (g.where(F.col("total_orders") > min_orders)
            .select("category_english", F.col("total_orders").cast("long"),
                    F.col("score").cast("double").alias("avg_review_score"))
            .orderBy(F.col("avg_review_score").asc_nulls_last(), "category_english"))


# Seller quadrant labels against the mart means.
CHAMPION = "Champion"
HIGH_REVENUE_LOW_QUALITY = "High Revenue, Low Quality"
RISING_STAR = "Rising Star"
AT_RISK = "At Risk"


def seller_quadrants(v2: DataFrame) -> DataFrame:
    """Label each seller against the means over all sellers in the mart: revenue
    above the mean and score at least the mean is a Champion, and so on."""
    # Two exact means from one distributed aggregation; only these scalars reach
    # the driver, and they enter the plan as literals (no join with the sellers).
    means = v2.agg(
        F.try_divide(F.sum("_revenue2"), dec(F.count("_revenue2"), 22, 0)).alias("revenue"),
        F.try_divide(F.sum("_score3"), dec(F.count("_score3"), 22, 0)).alias("score"),
    ).first()
    rich = F.col("_revenue2") > F.lit(means.revenue) if means.revenue is not None else F.lit(False)
    good = (F.coalesce(F.col("_score3") >= F.lit(means.score), F.lit(False))
            if means.score is not None else F.lit(False))
    quadrant = (F.when(rich & good, CHAMPION).when(rich, HIGH_REVENUE_LOW_QUALITY)
                .when(good, RISING_STAR).otherwise(AT_RISK))
    return v2.select("seller_id", "gross_revenue", "avg_review_score", quadrant.alias("quadrant"))


def top_sellers(v2: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` sellers of the mart by revenue, ties by seller id."""
    return (v2.orderBy(F.col("_revenue2").desc(), "seller_id").limit(n)
            .select("seller_id", "seller_state", "gross_revenue", "avg_review_score", "avg_fulfillment_days"))


def state_concentration(v1: DataFrame) -> DataFrame:
    """Each state's share of active GMV and its rank by mean delivery delay."""
    active = is_active()
    delivered_delay = F.when(is_delivered(), F.col("_delay_us"))
    g = v1.where(active).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("active_orders"),
        dec(F.sum("_payment"), 30, 2).alias("gmv"),
        F.sum(dec(delivered_delay, 20, 0)).alias("delay_sum"),
        F.count(delivered_delay).alias("delay_n"))
    exact_delay = F.try_divide(dec(F.col("delay_sum"), 30, 0), dec(F.col("delay_n"), 22, 0))
    g = g.withColumn("_delay", exact_delay)
    ranked = F.when(F.col("_delay").isNotNull(), small_rank([F.col("_delay").desc_nulls_last()]))
    return g.select(
        "customer_state", F.col("active_orders").cast("long"),
        rounded(F.col("gmv"), 2).alias("gmv"),
        pct(F.col("gmv"), small_total(F.col("gmv")), 2, scale=2).alias("gmv_share_pct"),
        mean_days(F.col("delay_sum"), F.col("delay_n"), 1).alias("avg_delay_days"),
        ranked.cast("int").alias("delay_rank"))


def delivery_trend(v1: DataFrame) -> DataFrame:
    """On-time rate and mean delay of delivered orders by purchase month."""
    g = (v1.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull())
         .groupBy("order_month").agg(
             F.count(F.lit(1)).alias("n"),
             F.count(F.when(F.col("delivery_status") == ON_TIME, 1)).alias("on_time"),
             F.sum(dec(F.col("_delay_us"), 20, 0)).alias("delay_sum"),
             F.count("_delay_us").alias("delay_n")))
    return g.select(
        "order_month", F.col("n").cast("long").alias("delivered_orders"),
        pct(F.col("on_time"), F.col("n"), 1).alias("on_time_rate_pct"),
        mean_days(F.col("delay_sum"), F.col("delay_n"), 1).alias("avg_delay_days"),
    ).orderBy("order_month")


def sellers_by_state(v2: DataFrame) -> DataFrame:
    """Qualifying sellers and their revenue per seller state."""
    g = v2.groupBy("seller_state").agg(F.count(F.lit(1)).alias("sellers"),
                                       F.sum("_revenue2").alias("rev"))
    return g.select(
        "seller_state", F.col("sellers").cast("long"),
        rounded(F.col("rev"), 2).alias("gross_revenue"),
        pct(F.col("rev"), small_total(F.col("rev")), 2, scale=2).alias("revenue_share_pct"),
    ).orderBy(F.col("gross_revenue").desc(), "seller_state")


# --------------------------------------------------------------------------- SQL statements

_ORDER_ROWS_SQL = """
pay AS (SELECT order_id, sum(CAST(payment_value * 100 AS HUGEINT)) AS pay_c FROM order_payments GROUP BY order_id),
rv AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS sn FROM order_reviews GROUP BY order_id),
v1 AS (SELECT o.order_id, o.order_status, o.order_purchase_timestamp,
              CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, c.customer_state,
              pay.pay_c,
              CASE WHEN rv.sn > 0 THEN (sign(rv.s) * ((2 * abs(CAST(rv.s AS HUGEINT)) * 1000000000000000000 + rv.sn)
                   // (2 * rv.sn))) END AS m18,
              CAST(rv.s AS DOUBLE) / nullif(rv.sn, 0) AS score,
              epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date) AS dl,
              CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date
                   THEN 'On Time' ELSE 'Late' END AS delivery_status
       FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
       LEFT JOIN pay ON pay.order_id = o.order_id LEFT JOIN rv ON rv.order_id = o.order_id)"""

_E18 = "1000000000000000000"

EXECUTIVE_KPIS_SQL = f"""
WITH {_ORDER_ROWS_SQL}
SELECT CAST(sum(pay_c) AS DOUBLE) / 100 AS total_gmv, count(DISTINCT order_id) AS total_orders,
       {rdiv('sum(m18)', f'CAST(count(m18) AS HUGEINT) * {_E18}', 1)} AS avg_review_score,
       CAST(count(*) FILTER (WHERE delivery_status = 'On Time') AS DOUBLE) / count(*) AS on_time_rate
FROM v1
"""

MONTHLY_GMV_LINE_SQL = f"""
WITH {_ORDER_ROWS_SQL},
g AS (SELECT order_month, sum(pay_c) AS c FROM v1 WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT order_month, CAST(c AS DOUBLE) / 100 AS gmv,
       CAST(sum(c) OVER () AS DOUBLE) / (100 * count(c) OVER ()) AS avg_monthly_gmv
FROM g ORDER BY order_month
"""

STATE_MAP_SQL = f"""
SELECT customer_state, state_lat, state_lng, total_gmv, total_orders FROM ({GEO_ORDERS_SQL})
"""

TOP_CATEGORIES_SQL = f"""
SELECT category_english, sum(gross_revenue) AS gross_revenue
FROM ({CATEGORY_PERFORMANCE_SQL}) GROUP BY category_english
ORDER BY sum(CAST(round(gross_revenue * 100) AS HUGEINT)) DESC, category_english LIMIT 10
"""

ON_TIME_BY_STATE_SQL = f"""
WITH {_ORDER_ROWS_SQL}
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE delivery_status = 'On Time') AS on_time_orders,
       CAST(count(*) FILTER (WHERE delivery_status = 'On Time') AS DOUBLE) / count(*) AS on_time_rate
FROM v1 WHERE order_status = 'delivered' GROUP BY customer_state ORDER BY on_time_rate, customer_state
"""

REVIEW_HISTOGRAM_SQL = f"""
WITH {_ORDER_ROWS_SQL}
SELECT score AS review_score, count(*) AS orders FROM v1 GROUP BY score ORDER BY review_score NULLS FIRST
"""

DELAY_SCORE_TREND_SQL = f"""
WITH {_ORDER_ROWS_SQL},
g AS (SELECT customer_state, CAST(sum(dl) AS DOUBLE) / (count(dl) * 86400000000) AS avg_delay_days,
             avg(score) AS avg_review_score FROM v1 GROUP BY customer_state),
b AS (SELECT *, CASE WHEN avg_delay_days IS NOT NULL AND avg_review_score IS NOT NULL THEN avg_delay_days END AS x,
             CASE WHEN avg_delay_days IS NOT NULL AND avg_review_score IS NOT NULL THEN avg_review_score END AS y
      FROM g),
f AS (SELECT *, count(x) OVER () AS n, var_pop(x) OVER () AS vx, regr_slope(y, x) OVER () AS sl,
             regr_intercept(y, x) OVER () AS ic, regr_r2(y, x) OVER () AS r2_ FROM b)
SELECT customer_state, avg_delay_days, avg_review_score,
       CASE WHEN n >= 2 AND vx > 0 THEN sl END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN ic END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN r2_ END AS r2
FROM f
"""

CATEGORY_SCORES_SQL = f"""
SELECT category_english, CAST(sum(total_orders) AS BIGINT) AS total_orders, avg(avg_review_score) AS avg_review_score
FROM ({CATEGORY_PERFORMANCE_SQL}) GROUP BY category_english HAVING sum(total_orders) > 500
ORDER BY avg_review_score NULLS LAST, category_english
"""

_SELLER_MART_ROWS_SQL = f"""{_seller_rows_sql(True)},
v2 AS (SELECT *, CASE WHEN sn > 0 THEN {rint('s', 'sn', 3)} END AS s3
       FROM g WHERE total_orders >= 5)"""

SELLER_QUADRANTS_SQL = f"""
WITH {_SELLER_MART_ROWS_SQL},
mm AS (SELECT sum(rev_c) AS rs, count(*) AS rn, sum(CASE WHEN sn > 0 THEN s3 END) AS ss,
              count(CASE WHEN sn > 0 THEN s3 END) AS sc FROM v2)
SELECT seller_id, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue, {rdiv('s', 'sn', 3)} AS avg_review_score,
       CASE WHEN rev_c * rn > rs AND sn > 0 AND s3 * sc >= ss THEN '{CHAMPION}'
            WHEN rev_c * rn > rs THEN '{HIGH_REVENUE_LOW_QUALITY}'
            WHEN sn > 0 AND s3 * sc >= ss THEN '{RISING_STAR}' ELSE '{AT_RISK}' END AS quadrant
FROM v2, mm
"""

TOP_SELLERS_SQL = f"""
WITH {_SELLER_MART_ROWS_SQL}
SELECT seller_id, seller_state, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       {rdiv('s', 'sn', 3)} AS avg_review_score, {rdays('f_sum', 'f_n', 1)} AS avg_fulfillment_days
FROM v2 ORDER BY rev_c DESC, seller_id LIMIT 20
"""

SELLERS_BY_STATE_SQL = f"""
WITH {_SELLER_MART_ROWS_SQL},
g2 AS (SELECT seller_state, count(*) AS sellers, sum(rev_c) AS rev_c FROM v2 GROUP BY seller_state)
SELECT seller_state, sellers, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       {rpct('rev_c', 'sum(rev_c) OVER ()', 2)} AS revenue_share_pct
FROM g2 ORDER BY rev_c DESC, seller_state
"""

STATE_CONCENTRATION_SQL = f"""
WITH {_ORDER_ROWS_SQL},
g AS (SELECT customer_state, count(*) AS active_orders, sum(pay_c) AS gmv_c,
             sum(CASE WHEN order_status = 'delivered' THEN dl END) AS dl_sum,
             count(CASE WHEN order_status = 'delivered' THEN dl END) AS dl_n
      FROM v1 WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY customer_state)
SELECT customer_state, active_orders, CAST(gmv_c AS DOUBLE) / 100 AS gmv,
       {rpct('gmv_c', 'sum(gmv_c) OVER ()', 2)} AS gmv_share_pct,
       {rdays('dl_sum', 'dl_n', 1)} AS avg_delay_days,
       CASE WHEN dl_n > 0 THEN CAST(rank() OVER (ORDER BY CASE WHEN dl_n > 0 THEN dl_sum / dl_n END DESC NULLS LAST)
            AS INTEGER) END AS delay_rank
FROM g
"""

DELIVERY_TREND_SQL = f"""
WITH {_ORDER_ROWS_SQL}
SELECT order_month, count(*) AS delivered_orders,
       {rpct("count(*) FILTER (WHERE delivery_status = 'On Time')", 'count(*)', 1)} AS on_time_rate_pct,
       {rdays('sum(dl)', 'count(dl)', 1)} AS avg_delay_days
FROM v1 WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
GROUP BY order_month ORDER BY order_month
"""
