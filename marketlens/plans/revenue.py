"""Revenue analyses: monthly GMV, category revenue and freight burden.

Grains matter here. ``monthly_gmv`` pairs every payment of an order with every
item line of the order, so GMV is inflated by the item count and freight by the
payment count; ``category_revenue`` repeats an order's item lines once per review.
Those figures are reproduced exactly from per-order roll-ups (sum x other child's
count) instead of materialising the pairs. The ``_dedup`` variants count each
payment, item line and order once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import dec, dquotient, mean, pct, quotient, rounded
from ..functions.orders import category_name, is_active, month_start
from ..functions.sqltext import cents, rdiv, rint, rmoney, rpct
from ..operators.ranking import small_rank, small_total
from ..operators.rollups import items_by_order, payments_by_order, reviews_by_order
from ..sources.tables import Marketplace

ACTIVE_SQL = "order_status NOT IN ('canceled', 'unavailable')"


# --------------------------------------------------------------------------- monthly GMV

def _gmv_orders(m: Marketplace) -> DataFrame:
    """Active orders with a purchase time, at least one payment and one item line,
    with their per-order payment and item roll-ups."""
    orders = (m.orders.where(is_active() & F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", month_start().alias("order_month")))
    return (orders.join(payments_by_order(m.order_payments), "order_id")
            .join(items_by_order(m.order_items), "order_id"))


def _monthly_pair_totals(m: Marketplace) -> DataFrame:
    """Per month, sums over the (payment row, item line) pairs of each order."""
    j = _gmv_orders(m)
    # One row per order (order ids are keys), so counting rows counts orders.
    return j.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        dec(F.sum(F.col("pay_total") * F.col("item_rows")), 30, 2).alias("gmv_x"),
        F.sum(F.col("pay_rows") * F.col("item_rows")).alias("pairs"),
        dec(F.sum(F.col("item_freight") * F.col("pay_rows")), 30, 2).alias("freight_x"),
    )


def _with_trend(g: DataFrame, rolling: int) -> DataFrame:
    """Month-on-month growth and a trailing moving average over present months.

    One row per month: a small, bounded window.
    """
    w = Window.orderBy("order_month")
    prev = F.lag("gmv_x").over(w)
    frame = w.rowsBetween(-(rolling - 1), Window.currentRow)
    return g.withColumns({
        "mom_growth_pct": rounded(dquotient((F.col("gmv_x") - prev) * 100, prev, 2, 2), 1),
        "rolling_avg": mean(F.sum("gmv_x").over(frame), F.count("gmv_x").over(frame), 2, scale=2),
    })


def monthly_gmv(m: Marketplace, rolling: int = 3) -> DataFrame:
    """Monthly GMV at the payment-by-item grain, with growth and a moving average.

    ``gmv`` sums payment_value over every (payment, item) pair; ``avg_order_value``
    is the mean per pair; ``freight_pct`` is 100 x pair freight / gmv rounded to two
    places and then to one.
    """
    g = _with_trend(_monthly_pair_totals(m), rolling)
    freight_pct = F.round(F.round(dquotient(F.col("freight_x") * 100, F.col("gmv_x"), 2, 2), 2), 1)
    return g.select(
        "order_month",
        F.col("total_orders").cast("long"),
        F.col("unique_customers").cast("long"),
        rounded(F.col("gmv_x"), 2).alias("gmv"),
        mean(F.col("gmv_x"), F.col("pairs"), 2, scale=2).alias("avg_order_value"),
        freight_pct.cast("double").alias("freight_pct"),
        "mom_growth_pct",
        F.col("rolling_avg").alias(f"rolling_{rolling}m_avg_gmv"),
    ).orderBy("order_month")


def report_monthly_gmv(m: Marketplace) -> DataFrame:
    """Report form of ``monthly_gmv``: the same pair grain, no windows."""
    g = _monthly_pair_totals(m)
    return g.select(
        "order_month",
        F.col("total_orders").cast("long"),
        rounded(F.col("gmv_x"), 2).alias("gmv"),
        mean(F.col("gmv_x"), F.col("pairs"), 2, scale=2).alias("avg_order_value"),
        rounded(F.col("freight_x"), 2).alias("total_freight"),
    ).orderBy("order_month")


def monthly_gmv_dedup(m: Marketplace, rolling: int = 3) -> DataFrame:
    """Monthly GMV counting each payment row and each item line once."""
    j = _gmv_orders(m)
    g = j.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        dec(F.sum("pay_total"), 30, 2).alias("gmv_x"),
        dec(F.sum("item_freight"), 30, 2).alias("freight_x"),
    )
    g = _with_trend(g, rolling)
    return g.select(
        "order_month",
        F.col("total_orders").cast("long"),
        F.col("unique_customers").cast("long"),
        rounded(F.col("gmv_x"), 2).alias("gmv"),
        mean(F.col("gmv_x"), F.col("total_orders"), 2, scale=2).alias("avg_order_value"),
        rounded(dquotient(F.col("freight_x") * 100, F.col("gmv_x"), 2, 2), 1).alias("freight_pct"),
        "mom_growth_pct",
        F.col("rolling_avg").alias(f"rolling_{rolling}m_avg_gmv"),
    ).orderBy("order_month")


_MONTHLY_PAIRS_SQL = f"""
o AS (SELECT order_id, customer_id,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month
      FROM market_orders
      WHERE {ACTIVE_SQL} AND order_purchase_timestamp IS NOT NULL),
pairs AS (SELECT o.order_month, o.order_id, o.customer_id,
                 {cents('p.payment_value')} AS pay_c, {cents('i.freight_value')} AS fr_c
          FROM o JOIN order_payments p ON p.order_id = o.order_id
                 JOIN order_items i ON i.order_id = o.order_id),
g AS (SELECT order_month, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers,
             sum(pay_c) AS gmv_c, count(*) AS n, sum(fr_c) AS fr_c
      FROM pairs GROUP BY order_month)"""

MONTHLY_GMV_SQL = f"""
WITH {_MONTHLY_PAIRS_SQL},
w AS (SELECT *, lag(gmv_c) OVER (ORDER BY order_month) AS prev_c,
             sum(gmv_c) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_c,
             count(*) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_n
      FROM g)
SELECT order_month, total_orders, unique_customers,
       CAST(gmv_c AS DOUBLE) / 100 AS gmv,
       {rmoney('gmv_c', 'n', 2)} AS avg_order_value,
       CASE WHEN gmv_c = 0 THEN NULL
            ELSE CAST({rint(rint('100 * fr_c', 'gmv_c', 2), '10', 0)} AS DOUBLE) / 10 END AS freight_pct,
       {rpct('gmv_c - prev_c', 'prev_c', 1)} AS mom_growth_pct,
       {rmoney('roll_c', 'roll_n', 2)} AS rolling_3m_avg_gmv
FROM w ORDER BY order_month
"""

REPORT_MONTHLY_GMV_SQL = f"""
WITH {_MONTHLY_PAIRS_SQL}
SELECT order_month, total_orders, CAST(gmv_c AS DOUBLE) / 100 AS gmv,
       {rmoney('gmv_c', 'n', 2)} AS avg_order_value,
       CAST(fr_c AS DOUBLE) / 100 AS total_freight
FROM g ORDER BY order_month
"""

MONTHLY_GMV_DEDUP_SQL = f"""
WITH o AS (SELECT order_id, customer_id,
                  CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month
           FROM market_orders
           WHERE {ACTIVE_SQL} AND order_purchase_timestamp IS NOT NULL),
pay AS (SELECT order_id, sum({cents('payment_value')}) AS pay_c FROM order_payments GROUP BY order_id),
itm AS (SELECT order_id, sum({cents('freight_value')}) AS fr_c FROM order_items GROUP BY order_id),
g AS (SELECT order_month, count(DISTINCT o.order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers,
             sum(pay_c) AS gmv_c, sum(fr_c) AS fr_c
      FROM o JOIN pay ON pay.order_id = o.order_id JOIN itm ON itm.order_id = o.order_id
      GROUP BY order_month),
w AS (SELECT *, lag(gmv_c) OVER (ORDER BY order_month) AS prev_c,
             sum(gmv_c) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_c,
             count(*) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll_n
      FROM g)
SELECT order_month, total_orders, unique_customers,
       CAST(gmv_c AS DOUBLE) / 100 AS gmv,
       {rmoney('gmv_c', 'total_orders', 2)} AS avg_order_value,
       {rpct('fr_c', 'gmv_c', 1)} AS freight_pct,
       {rpct('gmv_c - prev_c', 'prev_c', 1)} AS mom_growth_pct,
       {rmoney('roll_c', 'roll_n', 2)} AS rolling_3m_avg_gmv
FROM w ORDER BY order_month
"""


# --------------------------------------------------------------------------- categories

# Category segment labels, by revenue and volume rank.
STAR = "Star (high revenue + high volume)"
PREMIUM = "Premium (high revenue, lower volume)"
MASS = "Mass (high volume, lower revenue)"
LONG_TAIL = "Long tail"


def category_items(m: Marketplace) -> DataFrame:
    """Item lines of active orders with a known product, rolled up per (order,
    product, seller) into ``lines``, ``price_sum`` and ``freight_sum``, with their
    category names and the review roll-up of their order (NULL counts when the
    order has no review).

    The roll-up runs right after the join on ``order_id``, whose partitioning
    already groups each (order, product, seller), so it costs no shuffle and
    shrinks the rows that the product join then shuffles.
    """
    active = m.orders.where(is_active()).select("order_id")
    lines = (m.order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(active, "order_id")
             .groupBy("order_id", "product_id", "seller_id").agg(
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("price").alias("price_sum"),
                 F.sum("freight_value").alias("freight_sum"))
             .join(reviews_by_order(m.order_reviews), "order_id", "left"))
    products = m.products.select("product_id", "product_category_name")
    names = m.category_translation.select("product_category_name", "product_category_name_english")
    return (lines.join(products, "product_id")
            .join(names, "product_category_name", "left"))


def category_review_grain(m: Marketplace, keys: list) -> DataFrame:
    """Per-group totals at the item x review grain (an order with k reviews repeats
    each of its lines k times; an unreviewed order counts each line once)."""
    weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    lines = F.col("lines")
    return category_items(m).groupBy(*keys).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("seller_id").alias("unique_sellers"),
        dec(F.sum(F.col("price_sum") * weight), 30, 2).alias("revenue"),
        dec(F.sum(F.col("freight_sum") * weight), 30, 2).alias("freight"),
        F.sum(lines * weight).alias("rows"),
        F.sum(lines * F.col("score_sum")).alias("score_sum"),
        F.sum(lines * F.col("score_n")).alias("score_n"),
    )


def _segment(rev_rank, vol_rank, top: int):
    return (F.when((rev_rank <= top) & (vol_rank <= top), STAR)
            .when(rev_rank <= top, PREMIUM)
            .when(vol_rank <= top, MASS)
            .otherwise(LONG_TAIL))


def _ranked_categories(g: DataFrame, top_rank: int, limit: int, score_col) -> DataFrame:
    # One row per category name: a small window.
    rev_rank = small_rank([F.col("revenue").desc()])
    vol_rank = small_rank([F.col("total_orders").desc()])
    out = g.select(
        rev_rank.alias("revenue_rank"),
        "category",
        F.col("total_orders").cast("long"),
        F.col("unique_sellers").cast("long"),
        rounded(F.col("revenue"), 2).alias("gross_revenue"),
        pct(F.col("revenue"), small_total(F.col("revenue")), 2, scale=2).alias("revenue_share_pct"),
        mean(F.col("revenue"), F.col("rows"), 2, scale=2).alias("avg_item_price"),
        score_col.alias("avg_review_score"),
        vol_rank.alias("volume_rank"),
    )
    out = out.withColumn("category_segment", _segment(F.col("revenue_rank"), F.col("volume_rank"), top_rank))
    return out.orderBy("revenue_rank", "category").limit(limit)


def category_revenue(m: Marketplace, top_rank: int = 10, limit: int = 30) -> DataFrame:
    """Top categories by item revenue at the item x review grain, with ranks and segments.

    Ranks (with gaps) and the revenue share are computed over all categories before
    the limit.
    """
    g = category_review_grain(m, [category_name().alias("category")])
    score = mean(F.col("score_sum"), F.col("score_n"), 2)
    return _ranked_categories(g, top_rank, limit, score)


def category_revenue_dedup(m: Marketplace, top_rank: int = 10, limit: int = 30) -> DataFrame:
    """Category ranking with each item line once; the review score is the mean over
    the category's reviewed orders of each order's mean score."""
    # The rows of an order in a category are few; the first of them stands for the order.
    in_order = Window.partitionBy("category", "order_id").orderBy("product_id", "seller_id")
    items = (category_items(m).withColumn("category", category_name())
             .withColumn("stands_for_order", F.row_number().over(in_order) == 1))
    order_score = F.when(F.col("stands_for_order"), F.try_divide(dec(F.col("score_sum"), 20, 0), dec(F.col("score_n"), 20, 0)))
    g = items.groupBy("category").agg(
        F.count_if("stands_for_order").alias("total_orders"),
        F.countDistinct("seller_id").alias("unique_sellers"),
        dec(F.sum("price_sum"), 30, 2).alias("revenue"),
        F.sum("lines").alias("rows"),
        F.sum(order_score).alias("score_total"), F.count(order_score).alias("scored_orders"))
    score = rounded(F.try_divide(F.col("score_total"), dec(F.col("scored_orders"), 22, 0)), 2)
    return _ranked_categories(g, top_rank, limit, score)


def report_category_revenue(m: Marketplace, limit: int = 30) -> DataFrame:
    """Report form of category revenue: top categories by revenue, ties by name."""
    g = category_review_grain(m, [category_name().alias("category")])
    return g.select(
        "category",
        F.col("total_orders").cast("long"),
        rounded(F.col("revenue"), 2).alias("gross_revenue"),
        mean(F.col("revenue"), F.col("rows"), 2, scale=2).alias("avg_price"),
        mean(F.col("score_sum"), F.col("score_n"), 2).alias("avg_review_score"),
        F.col("revenue").alias("_revenue"),
    ).orderBy(F.col("_revenue").desc(), "category").limit(limit).drop("_revenue")


_CATEGORY_ROWS_SQL = f"""
rv AS (SELECT order_id, count(*) AS review_rows, sum(review_score) AS score_sum,
              count(review_score) AS score_n
       FROM order_reviews GROUP BY order_id),
rows_ AS (SELECT coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
                 t.product_category_name_english AS english, p.product_category_name AS original,
                 i.order_id, i.seller_id, {cents('i.price')} AS price_c, {cents('i.freight_value')} AS fr_c,
                 greatest(coalesce(rv.review_rows, 0), 1) AS w, rv.score_sum, rv.score_n
          FROM order_items i
          JOIN market_orders o ON o.order_id = i.order_id
          JOIN products p ON p.product_id = i.product_id
          LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
          LEFT JOIN rv ON rv.order_id = i.order_id
          WHERE o.{ACTIVE_SQL})"""

_SEGMENT_SQL = f"""CASE WHEN revenue_rank <= 10 AND volume_rank <= 10 THEN '{STAR}'
            WHEN revenue_rank <= 10 THEN '{PREMIUM}'
            WHEN volume_rank <= 10 THEN '{MASS}' ELSE '{LONG_TAIL}' END"""

CATEGORY_REVENUE_SQL = f"""
WITH {_CATEGORY_ROWS_SQL},
g AS (SELECT category, count(DISTINCT order_id) AS total_orders, count(DISTINCT seller_id) AS unique_sellers,
             sum(price_c * w) AS rev_c, sum(w) AS n, sum(score_sum) AS s, sum(score_n) AS sn
      FROM rows_ GROUP BY category),
r AS (SELECT *, CAST(rank() OVER (ORDER BY rev_c DESC) AS INTEGER) AS revenue_rank,
             CAST(rank() OVER (ORDER BY total_orders DESC) AS INTEGER) AS volume_rank,
             sum(rev_c) OVER () AS all_c FROM g)
SELECT revenue_rank, category, total_orders, unique_sellers, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       {rpct('rev_c', 'all_c', 2)} AS revenue_share_pct,
       {rmoney('rev_c', 'n', 2)} AS avg_item_price,
       {rdiv('s', 'sn', 2)} AS avg_review_score, volume_rank,
       {_SEGMENT_SQL} AS category_segment
FROM r ORDER BY revenue_rank, category LIMIT 30
"""

CATEGORY_REVENUE_DEDUP_SQL = f"""
WITH {_CATEGORY_ROWS_SQL},
per_order AS (SELECT category, order_id,
                     any_value(CASE WHEN score_n > 0 THEN {rint('score_sum', 'score_n', 18)} END) AS m18
              FROM rows_ GROUP BY category, order_id),
sc AS (SELECT category, sum(m18) AS m18_sum, count(m18) AS scored FROM per_order GROUP BY category),
g AS (SELECT category, count(DISTINCT order_id) AS total_orders, count(DISTINCT seller_id) AS unique_sellers,
             sum(price_c) AS rev_c, count(*) AS n
      FROM rows_ GROUP BY category),
r AS (SELECT g.*, sc.m18_sum, sc.scored,
             CAST(rank() OVER (ORDER BY rev_c DESC) AS INTEGER) AS revenue_rank,
             CAST(rank() OVER (ORDER BY total_orders DESC) AS INTEGER) AS volume_rank,
             sum(rev_c) OVER () AS all_c FROM g LEFT JOIN sc ON sc.category = g.category)
SELECT revenue_rank, category, total_orders, unique_sellers, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       {rpct('rev_c', 'all_c', 2)} AS revenue_share_pct,
       {rmoney('rev_c', 'n', 2)} AS avg_item_price,
       {rdiv('m18_sum', 'CAST(scored AS HUGEINT) * 1000000000000000000', 2)} AS avg_review_score, volume_rank,
       {_SEGMENT_SQL} AS category_segment
FROM r ORDER BY revenue_rank, category LIMIT 30
"""

REPORT_CATEGORY_REVENUE_SQL = f"""
WITH {_CATEGORY_ROWS_SQL},
g AS (SELECT category, count(DISTINCT order_id) AS total_orders,
             sum(price_c * w) AS rev_c, sum(w) AS n, sum(score_sum) AS s, sum(score_n) AS sn
      FROM rows_ GROUP BY category)
SELECT category, total_orders, CAST(rev_c AS DOUBLE) / 100 AS gross_revenue,
       {rmoney('rev_c', 'n', 2)} AS avg_price, {rdiv('s', 'sn', 2)} AS avg_review_score
FROM g ORDER BY rev_c DESC, category LIMIT 30
"""


# --------------------------------------------------------------------------- freight

# Freight burden bands, highest first.
HIGH_FREIGHT = "High freight burden (>25% of price)"
MODERATE_FREIGHT = "Moderate freight burden"
EFFICIENT_FREIGHT = "Efficient freight (<15% of price)"


def _freight_by_state(m: Marketplace, bands: tuple[float, float]) -> DataFrame:
    price = F.col("price")
    # Per-line freight/price is an exact decimal with 13 places; zero prices are skipped.
    line_ratio = F.when(price != 0, F.col("freight_value") / price)
    per_order = m.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum(line_ratio).alias("ratio_sum"),
        F.count(line_ratio).alias("ratio_n"),
    )
    orders = m.orders.where(is_active()).select("order_id", "customer_id")
    customers = m.customers.select("customer_id", "customer_state")
    g = (per_order.join(orders, "order_id").join(customers, "customer_id")
         .groupBy("customer_state").agg(
             F.count(F.lit(1)).alias("total_orders"),  # one row per order
             F.sum("n").alias("n"),
             dec(F.sum("price_sum"), 30, 2).alias("price_sum"),
             dec(F.sum("freight_sum"), 30, 2).alias("freight_sum"),
             dec(F.sum("ratio_sum"), 30, 13).alias("ratio_sum"),
             F.sum("ratio_n").alias("ratio_n")))
    mean_ratio = quotient(F.col("ratio_sum"), F.col("ratio_n"), scale=13)
    low, high = bands
    band = (F.when(mean_ratio > F.lit(high), HIGH_FREIGHT)
            .when(mean_ratio > F.lit(low), MODERATE_FREIGHT)
            .otherwise(EFFICIENT_FREIGHT))
    return g.select(
        "customer_state",
        F.col("total_orders").cast("long"),
        mean(F.col("price_sum"), F.col("n"), 2, scale=2).alias("avg_item_price"),
        mean(F.col("freight_sum"), F.col("n"), 2, scale=2).alias("avg_freight"),
        rounded(mean_ratio * 100, 1).alias("freight_pct_of_price"),
        rounded(F.col("freight_sum"), 2).alias("total_freight_revenue"),
        band.alias("freight_efficiency"),
    )


def freight_by_state(m: Marketplace, bands: tuple[float, float] = (0.15, 0.25)) -> DataFrame:
    """Freight burden per customer state: the mean of per-line freight/price ratios
    (zero prices skipped) with a burden band on the unrounded mean."""
    return _freight_by_state(m, bands).orderBy(F.col("freight_pct_of_price").desc_nulls_last())


def report_freight_by_state(m: Marketplace) -> DataFrame:
    """Report form of ``freight_by_state``: its first five columns."""
    return (_freight_by_state(m, (0.15, 0.25))
            .select("customer_state", "total_orders", "avg_item_price", "avg_freight",
                    "freight_pct_of_price")
            .orderBy(F.col("freight_pct_of_price").desc_nulls_last()))


_FREIGHT_SQL = f"""
WITH l AS (SELECT c.customer_state, i.order_id, {cents('i.price')} AS pr_c, {cents('i.freight_value')} AS fr_c
           FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
           JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.{ACTIVE_SQL}),
g AS (SELECT customer_state, count(DISTINCT order_id) AS total_orders, count(*) AS n,
             sum(pr_c) AS pr_c, sum(fr_c) AS fr_c,
             sum(CASE WHEN pr_c <> 0 THEN {rint('fr_c', 'pr_c', 13)} END) AS r13,
             count(CASE WHEN pr_c <> 0 THEN 1 END) AS rn
      FROM l GROUP BY customer_state)"""

FREIGHT_BY_STATE_SQL = f"""{_FREIGHT_SQL}
SELECT customer_state, total_orders, {rmoney('pr_c', 'n', 2)} AS avg_item_price,
       {rmoney('fr_c', 'n', 2)} AS avg_freight,
       {rdiv('r13', 'CAST(rn AS HUGEINT) * 100000000000', 1)} AS freight_pct_of_price,
       CAST(fr_c AS DOUBLE) / 100 AS total_freight_revenue,
       CASE WHEN rn > 0 AND r13 * 4 > CAST(rn AS HUGEINT) * 10000000000000 THEN '{HIGH_FREIGHT}'
            WHEN rn > 0 AND r13 * 20 > CAST(rn AS HUGEINT) * 30000000000000 THEN '{MODERATE_FREIGHT}'
            ELSE '{EFFICIENT_FREIGHT}' END AS freight_efficiency
FROM g ORDER BY freight_pct_of_price DESC NULLS LAST
"""

REPORT_FREIGHT_BY_STATE_SQL = f"""{_FREIGHT_SQL}
SELECT customer_state, total_orders, {rmoney('pr_c', 'n', 2)} AS avg_item_price,
       {rmoney('fr_c', 'n', 2)} AS avg_freight,
       {rdiv('r13', 'CAST(rn AS HUGEINT) * 100000000000', 1)} AS freight_pct_of_price
FROM g ORDER BY freight_pct_of_price DESC NULLS LAST
"""
