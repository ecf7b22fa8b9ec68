"""Delivery analyses: speed and punctuality by state, lateness buckets against
review scores, and the seller-state x customer-state delay matrix.

Durations are integer microseconds between two timestamps; "delay" is delivered
minus estimated (positive is late). ``delivery_by_state`` and ``delay_heatmap`` are
counted over item lines; their per-order values are weighted by the order's line
count rather than joined line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exact import MICROS_PER_DAY, count_where, dec, max_days, mean, mean_days, pct, rounded
from ..functions.orders import delay_micros, delivery_micros, is_active, is_dated, is_delivered
from ..functions.sqltext import micros, rdays, rdiv, rpct
from ..operators.ranking import small_total
from ..operators.rollups import points_by_zip
from ..session import store

DAY = MICROS_PER_DAY

# Lateness bucket labels, earliest first.
ON_TIME = "On time or early"
SLIGHTLY_LATE = "Slightly late (1-3 days)"
LATE = "Late (4-7 days)"
VERY_LATE = "Very late (>7 days)"
# The compact report writes the day ranges with an en dash (U+2013).
SLIGHTLY_LATE_DASH = "Slightly late (1–3 days)"
LATE_DASH = "Late (4–7 days)"


def _delivered_dated(m, dated: bool = True) -> DataFrame:
    cond = is_delivered() & (is_dated() if dated else F.col("order_delivered_customer_date").isNotNull())
    return m.orders.where(cond).select(
        "order_id", "customer_id",
        delivery_micros().alias("delivery_us"),
        delay_micros().alias("delay_us"))


def _order_lines(m, orders: DataFrame) -> DataFrame:
    """The given orders' item lines, counted per (order, seller), with the order's columns.

    Lines meet their order partitioned by order_id, where this count needs no shuffle of
    its own. Callers sum up per seller and customer state before they join sellers, so a
    seller with very many lines brings only a row per state to that join.
    """
    keys = orders.columns + ["seller_id"]
    return (m.order_items.select("order_id", "seller_id").join(orders, "order_id")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")))


# --------------------------------------------------------------------------- by state

def _delivery_totals(rows: DataFrame, keys: list[str], weight: Column, severe_days: int = 7) -> DataFrame:
    d, t = F.col("delivery_us"), F.col("delay_us")
    w = weight
    return rows.groupBy(*keys).agg(
        F.sum(w).alias("n"),
        F.sum(F.when(d.isNotNull(), dec(d, 20, 0) * w)).alias("delivery_sum"),
        F.sum(F.when(d.isNotNull(), w)).alias("delivery_n"),
        F.sum(dec(t, 20, 0) * w).alias("delay_sum"),
        F.sum(F.when(t <= 0, w).otherwise(0)).alias("on_time"),
        F.sum(F.when(t > 0, w).otherwise(0)).alias("late"),
        F.sum(F.when(t < 0, w).otherwise(0)).alias("early"),
        F.sum(F.when(t > severe_days * DAY, w).otherwise(0)).alias("severe"),
        F.max("delay_us").alias("worst_us"),
    )


def delivery_by_state(m, severe_days: int = 7) -> DataFrame:
    """Delivery speed and punctuality per customer state over item lines of
    delivered, dated orders whose customer and sellers exist."""
    orders = _delivered_dated(m).join(m.customers.select("customer_id", "customer_state"), "customer_id")
    totals = _delivery_totals(_order_lines(m, orders), ["seller_id", "customer_state"], F.col("lines"), severe_days)
    sums = [c for c in totals.columns if c not in ("seller_id", "customer_state", "worst_us")]
    g = (totals.join(m.sellers.select("seller_id"), "seller_id").groupBy("customer_state")
         .agg(*(F.sum(c).alias(c) for c in sums), F.max("worst_us").alias("worst_us")))
    out = g.select(
        "customer_state",
        F.col("n").cast("long").alias("total_delivered"),
        mean_days(F.col("delivery_sum"), F.col("delivery_n"), 1).alias("avg_delivery_days"),
        mean_days(F.col("delay_sum"), F.col("n"), 1).alias("avg_delay_days"),
        pct(F.col("on_time"), F.col("n"), 1).alias("on_time_rate_pct"),
        F.col("late").cast("long").alias("late_orders"),
        F.col("early").cast("long").alias("early_orders"),
        F.col("severe").cast("long").alias("severely_late_orders"),
        max_days(F.col("worst_us"), 0).alias("worst_delay_days"),
    )
    return out.orderBy(F.col("avg_delay_days").desc_nulls_last(), "customer_state")


def report_delivery_by_state(m) -> DataFrame:
    """Delivery speed and on-time rate per customer state, one row per order."""
    orders = _delivered_dated(m).join(m.customers.select("customer_id", "customer_state"), "customer_id")
    g = _delivery_totals(orders, ["customer_state"], F.lit(1))
    return g.select(
        "customer_state",
        F.col("n").cast("long").alias("total_delivered"),
        mean_days(F.col("delivery_sum"), F.col("delivery_n"), 1).alias("avg_delivery_days"),
        mean_days(F.col("delay_sum"), F.col("n"), 1).alias("avg_delay_days"),
        pct(F.col("on_time"), F.col("n"), 1).alias("on_time_rate_pct"),
    ).orderBy(F.col("avg_delay_days").desc_nulls_last(), "customer_state")


_DELIVERED_SQL = """order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                    AND order_estimated_delivery_date IS NOT NULL"""

_STATE_TOTALS_SQL = f"""
g AS (SELECT customer_state, count(*) AS n,
             sum(dv) AS dv_sum, count(dv) AS dv_n, sum(dl) AS dl_sum,
             count(*) FILTER (WHERE dl <= 0) AS on_time, count(*) FILTER (WHERE dl > 0) AS late,
             count(*) FILTER (WHERE dl < 0) AS early, count(*) FILTER (WHERE dl > 7 * {DAY}) AS severe,
             max(dl) AS worst
      FROM r GROUP BY customer_state)"""

DELIVERY_BY_STATE_SQL = f"""
WITH r AS (SELECT c.customer_state,
                  {micros('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS dv,
                  {micros('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS dl
           FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
           JOIN order_items i ON i.order_id = o.order_id JOIN sellers s ON s.seller_id = i.seller_id
           WHERE {_DELIVERED_SQL}),
{_STATE_TOTALS_SQL}
SELECT customer_state, n AS total_delivered, {rdays('dv_sum', 'dv_n', 1)} AS avg_delivery_days,
       {rdays('dl_sum', 'n', 1)} AS avg_delay_days, {rpct('on_time', 'n', 1)} AS on_time_rate_pct,
       late AS late_orders, early AS early_orders, severe AS severely_late_orders,
       {rdiv('worst', str(DAY), 0)} AS worst_delay_days
FROM g ORDER BY avg_delay_days DESC NULLS LAST, customer_state
"""

REPORT_DELIVERY_BY_STATE_SQL = f"""
WITH r AS (SELECT c.customer_state,
                  {micros('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS dv,
                  {micros('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS dl
           FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
           WHERE {_DELIVERED_SQL}),
{_STATE_TOTALS_SQL}
SELECT customer_state, n AS total_delivered, {rdays('dv_sum', 'dv_n', 1)} AS avg_delivery_days,
       {rdays('dl_sum', 'n', 1)} AS avg_delay_days, {rpct('on_time', 'n', 1)} AS on_time_rate_pct
FROM g ORDER BY avg_delay_days DESC NULLS LAST, customer_state
"""


# --------------------------------------------------------------------------- review buckets

def lateness_bucket(delay: Column, edges: tuple[int, int] = (3, 7), numbered: bool = False,
                    dashed: bool = False) -> Column:
    """On time (delay <= 0), then late up to ``edges[0]`` days, up to ``edges[1]``
    days, and beyond; a NULL delay falls through to the last bucket."""
    slightly, late = (SLIGHTLY_LATE_DASH, LATE_DASH) if dashed else (SLIGHTLY_LATE, LATE)
    labels = [ON_TIME, slightly, late, VERY_LATE]
    if numbered:
        labels = [f"{i}. {label}" for i, label in enumerate(labels, start=1)]
    return (F.when(delay <= 0, labels[0])
            .when(delay <= edges[0] * DAY, labels[1])
            .when(delay <= edges[1] * DAY, labels[2])
            .otherwise(labels[3]))


def _review_rows(m, dated: bool) -> DataFrame:
    """Per delivered order: its delay and the count of its review rows by score."""
    s = F.col("review_score")
    per_order = m.order_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(s.cast("long")).alias("score_sum"),
        F.count(s).alias("score_n"),
        count_where(s == 1).alias("ones"),
        count_where(s == 5).alias("fives"))
    return _delivered_dated(m, dated).join(per_order, "order_id")


def _bucket_totals(m, dated: bool, **bucket) -> DataFrame:
    rows = _review_rows(m, dated)
    return rows.groupBy(lateness_bucket(F.col("delay_us"), **bucket).alias("delivery_bucket")).agg(
        F.sum("rows").alias("n"), F.sum("score_sum").alias("s"), F.sum("score_n").alias("sn"),
        F.sum("ones").alias("ones"), F.sum("fives").alias("fives"))


def review_vs_delay(m, edges: tuple[int, int] = (3, 7)) -> DataFrame:
    """Review scores per lateness bucket over review rows of delivered, dated orders,
    with each bucket's mean compared to the mean over all rows."""
    g = _bucket_totals(m, True, edges=edges)
    # Four bucket rows: the overall mean comes from their sums, not a second scan.
    total_s, total_n = small_total(F.col("s")), small_total(F.col("sn"))
    own_mean, overall_mean = (F.try_divide(dec(s, 20, 0), dec(n, 20, 0))
                              for s, n in ((F.col("s"), F.col("sn")), (total_s, total_n)))
    return g.select(
        "delivery_bucket",
        F.col("n").cast("long").alias("order_count"),
        mean(F.col("s"), F.col("sn"), 3).alias("avg_review_score"),
        rounded(own_mean - overall_mean, 3).alias("score_vs_overall_avg"),
        pct(F.col("ones"), F.col("n"), 1).alias("pct_1_star"),
        pct(F.col("fives"), F.col("n"), 1).alias("pct_5_star"),
    ).orderBy(F.col("avg_review_score").desc_nulls_last())


def report_review_vs_delay(m, numbered: bool = True) -> DataFrame:
    """Lateness buckets over review rows of delivered orders with a delivery date;
    a missing estimate falls in the last bucket. Numbered labels sort by label;
    plain labels (with en dashes) sort by mean score."""
    g = _bucket_totals(m, False, numbered=numbered, dashed=not numbered)
    out = g.select(
        "delivery_bucket",
        F.col("n").cast("long").alias("order_count"),
        mean(F.col("s"), F.col("sn"), 3).alias("avg_review_score"),
        pct(F.col("ones"), F.col("n"), 1).alias("pct_1_star"),
        pct(F.col("fives"), F.col("n"), 1).alias("pct_5_star"),
    )
    if numbered:
        return out.orderBy("delivery_bucket")
    return out.orderBy(F.col("avg_review_score").desc_nulls_last())


def report_review_vs_delay_plain(m) -> DataFrame:
    return report_review_vs_delay(m, numbered=False)


def one_star_lift(m, very_late_days: int = 7) -> DataFrame:
    """How many times more often very late deliveries get one-star reviews than
    on-time ones, over review rows of delivered, dated orders."""
    rows = _review_rows(m, True)
    t = F.col("delay_us")
    g = rows.agg(
        F.sum(F.when(t <= 0, F.col("rows")).otherwise(0)).alias("ot"),
        F.sum(F.when(t <= 0, F.col("ones")).otherwise(0)).alias("ot1"),
        F.sum(F.when(t > very_late_days * DAY, F.col("rows")).otherwise(0)).alias("vl"),
        F.sum(F.when(t > very_late_days * DAY, F.col("ones")).otherwise(0)).alias("vl1"))
    g = g.select(*(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("ot", "ot1", "vl", "vl1")))
    num = F.col("vl1").cast("double") * F.col("ot").cast("double")
    den = F.col("vl").cast("double") * F.col("ot1").cast("double")
    lift = F.when((F.col("vl") > 0) & (F.col("ot") > 0) & (F.col("ot1") > 0), num / den)
    return g.select(
        F.col("ot").alias("on_time_reviews"), F.col("ot1").alias("on_time_one_star"),
        F.col("vl").alias("very_late_reviews"), F.col("vl1").alias("very_late_one_star"),
        lift.alias("one_star_lift"))


def _bucket_sql(dl: str, numbered: bool, dashed: bool) -> str:
    slightly, late = (SLIGHTLY_LATE_DASH, LATE_DASH) if dashed else (SLIGHTLY_LATE, LATE)
    labels = [ON_TIME, slightly, late, VERY_LATE]
    if numbered:
        labels = [f"{i}. {label}" for i, label in enumerate(labels, start=1)]
    return (f"CASE WHEN {dl} <= 0 THEN '{labels[0]}' WHEN {dl} <= 3 * {DAY} THEN '{labels[1]}' "
            f"WHEN {dl} <= 7 * {DAY} THEN '{labels[2]}' ELSE '{labels[3]}' END")


def _review_rows_sql(dated: bool) -> str:
    cond = _DELIVERED_SQL if dated else (
        "order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL")
    return f"""r AS (SELECT rv.review_score AS score,
                  {micros('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS dl
           FROM order_reviews rv JOIN market_orders o ON o.order_id = rv.order_id
           WHERE {cond})"""


REVIEW_VS_DELAY_SQL = f"""
WITH {_review_rows_sql(True)},
b AS (SELECT {_bucket_sql('dl', False, False)} AS delivery_bucket, score FROM r),
g AS (SELECT delivery_bucket, count(*) AS n, sum(score) AS s, count(score) AS sn,
             count(*) FILTER (WHERE score = 1) AS ones, count(*) FILTER (WHERE score = 5) AS fives
      FROM b GROUP BY delivery_bucket),
t AS (SELECT sum(s) AS ts, sum(sn) AS tn FROM g)
SELECT delivery_bucket, n AS order_count, {rdiv('s', 'sn', 3)} AS avg_review_score,
       {rdiv('s * tn - ts * sn', 'sn * tn', 3)} AS score_vs_overall_avg,
       {rpct('ones', 'n', 1)} AS pct_1_star, {rpct('fives', 'n', 1)} AS pct_5_star
FROM g, t ORDER BY avg_review_score DESC NULLS LAST
"""


def _report_buckets_sql(numbered: bool) -> str:
    order = "delivery_bucket" if numbered else "avg_review_score DESC NULLS LAST"
    return f"""
WITH {_review_rows_sql(False)},
b AS (SELECT {_bucket_sql('dl', numbered, not numbered)} AS delivery_bucket, score FROM r),
g AS (SELECT delivery_bucket, count(*) AS n, sum(score) AS s, count(score) AS sn,
             count(*) FILTER (WHERE score = 1) AS ones, count(*) FILTER (WHERE score = 5) AS fives
      FROM b GROUP BY delivery_bucket)
SELECT delivery_bucket, n AS order_count, {rdiv('s', 'sn', 3)} AS avg_review_score,
       {rpct('ones', 'n', 1)} AS pct_1_star, {rpct('fives', 'n', 1)} AS pct_5_star
FROM g ORDER BY {order}
"""


REPORT_REVIEW_VS_DELAY_SQL = _report_buckets_sql(True)
REPORT_REVIEW_VS_DELAY_PLAIN_SQL = _report_buckets_sql(False)

ONE_STAR_LIFT_SQL = f"""
WITH {_review_rows_sql(True)},
g AS (SELECT count(*) FILTER (WHERE dl <= 0) AS ot, count(*) FILTER (WHERE dl <= 0 AND score = 1) AS ot1,
             count(*) FILTER (WHERE dl > 7 * {DAY}) AS vl,
             count(*) FILTER (WHERE dl > 7 * {DAY} AND score = 1) AS vl1 FROM r)
SELECT ot AS on_time_reviews, ot1 AS on_time_one_star, vl AS very_late_reviews, vl1 AS very_late_one_star,
       CASE WHEN vl > 0 AND ot > 0 AND ot1 > 0
            THEN (CAST(vl1 AS DOUBLE) * ot) / (CAST(vl AS DOUBLE) * ot1) END AS one_star_lift
FROM g
"""


# --------------------------------------------------------------------------- causes and distance

def late_delivery_causes(m) -> DataFrame:
    """Each seller's late orders, split into those handed over late and those the carrier delayed.

    A seller's limit in an order is the earliest of its lines; orders without one, or
    without carrier, delivery or estimated date, are left out.
    """
    orders = m.orders.where(is_delivered() & is_dated() & F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", F.col("order_delivered_carrier_date").alias("handed_over"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    limits = (m.order_items.where("seller_id is not null").groupBy("order_id", "seller_id")
              .agg(F.min("shipping_limit_date").alias("handover_limit")).where("handover_limit is not null"))
    late, late_handover = F.col("late"), F.col("handed_over") > F.col("handover_limit")
    g = limits.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), count_where(late_handover).alias("late_handovers"),
        count_where(late).alias("late_orders"), count_where(late & late_handover).alias("late_by_seller"),
        count_where(late & ~late_handover).alias("late_by_carrier"))
    return g.withColumn("late_by_seller_pct", F.try_divide(100.0 * F.col("late_by_seller"), F.col("late_orders")))


EARTH_RADIUS_KM = 6371.0


def _distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine)."""
    lat = F.sin(F.radians(lat_b - lat_a) / 2)
    lng = F.sin(F.radians(lng_b - lng_a) / 2)
    h = lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng * lng
    # Rounding may carry h beyond 1; least() would turn an unknown h into 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def freight_by_distance(m, step_km: int = 100) -> DataFrame:
    """Freight, its ratio to the price and delivery time of active item lines by seller-to-customer distance.

    Distances join the mean points of both zips and are rounded down to ``step_km``; lines
    with an unknown point share the NULL row. Means are unrounded.
    """
    orders = (m.orders.where(is_active()).select("order_id", "customer_id", delivery_micros().alias("delivery_us"))
              .join(m.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip")), "customer_id"))
    ratio = F.try_divide(F.col("freight_value").cast("double"), F.col("price").cast("double"))
    sums = ["item_lines", "freight", "freight_n", "ratio", "ratio_n", "delivery", "delivery_n"]
    # Lines are summed up per seller and customer zip first, so large sellers bring few rows to the joins.
    lines = (m.order_items.select("order_id", "seller_id", "price", "freight_value").join(orders, "order_id")
             .groupBy("seller_id", "to_zip").agg(
                 F.count(F.lit(1)).alias("item_lines"), F.sum("freight_value").alias("freight"),
                 F.count("freight_value").alias("freight_n"), F.sum(ratio).alias("ratio"), F.count(ratio).alias("ratio_n"),
                 F.sum(dec(F.col("delivery_us"), 20, 0)).alias("delivery"), F.count("delivery_us").alias("delivery_n"))
             .join(m.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip")), "seller_id")
             .groupBy("from_zip", "to_zip").agg(*(F.sum(c).alias(c) for c in sums)))
    points = points_by_zip(m.geolocation).select(
        "zip", F.try_divide(F.col("lat_sum").cast("double"), F.col("lat_n")).alias("lat"),
        F.try_divide(F.col("lng_sum").cast("double"), F.col("lng_n")).alias("lng"))
    distance = _distance_km(*(F.col(c) for c in ("from_lat", "from_lng", "to_lat", "to_lng")))
    g = (lines.join(points.toDF("from_zip", "from_lat", "from_lng"), "from_zip", "left")
         .join(points.toDF("to_zip", "to_lat", "to_lng"), "to_zip", "left")
         .groupBy((F.floor(distance / step_km) * step_km).cast("int").alias("distance_from_km"))
         .agg(*(F.sum(c).alias(c) for c in sums)))

    def average(name: str) -> Column:
        return F.try_divide(F.col(name).cast("double"), F.col(f"{name}_n").cast("double"))

    return g.select(
        "distance_from_km", "item_lines", average("freight").alias("avg_freight"),
        (100 * average("ratio")).alias("freight_pct_of_price"),
        (average("delivery") / MICROS_PER_DAY).alias("avg_delivery_days")).orderBy("distance_from_km")


# --------------------------------------------------------------------------- heatmap

def delay_heatmap(m) -> DataFrame:
    """Mean delay per (seller state, customer state) over item lines of delivered
    orders with a delivery date; lines without an estimate do not enter the mean."""
    orders = (_delivered_dated(m, dated=False)
              .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    t, w = F.col("delay_us"), F.col("lines")
    totals = _order_lines(m, orders).groupBy("seller_id", "customer_state").agg(
        F.sum(F.when(t.isNotNull(), dec(t, 20, 0) * w)).alias("delay_sum"),
        F.sum(F.when(t.isNotNull(), w)).alias("delay_n"))
    g = (totals.join(m.sellers.select("seller_id", "seller_state"), "seller_id").groupBy("seller_state", "customer_state")
         .agg(F.sum("delay_sum").alias("delay_sum"), F.sum("delay_n").alias("delay_n")))
    return g.select("seller_state", "customer_state",
                    mean_days(F.col("delay_sum"), F.col("delay_n"), 1).alias("avg_delay_days"))


def _unique_names(names: list[str]) -> list[str]:
    """Column names that stay distinct when compared without case: a later name
    that clashes gets ``_1``, ``_2``, ... appended."""
    seen, out = set(), []
    for name in names:
        candidate, n = name, 0
        while candidate.lower() in seen:
            n += 1
            candidate = f"{name}_{n}"
        seen.add(candidate.lower())
        out.append(candidate)
    return out


def delay_heatmap_wide(m) -> DataFrame:
    """The delay heatmap as a matrix: one row per seller state, one column per
    customer state as stored (a NULL state is the column ``null``; states that
    differ only in case get a numeric suffix, so the table can be written)."""
    long = store(delay_heatmap(m), "delay_heatmap")
    # States are a small bounded set; naming them up front spares pivot a second job.
    states = sorted({r[0] for r in long.select("customer_state").distinct().collect()},
                    key=lambda s: (s is None, s or ""))
    wide = long.groupBy("seller_state").pivot("customer_state", states).agg(F.first("avg_delay_days"))
    labels = ["null" if s is None else s for s in states]
    return wide.toDF("seller_state", *_unique_names(labels))


DELAY_HEATMAP_SQL = f"""
WITH r AS (SELECT s.seller_state, c.customer_state,
                  {micros('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS dl
           FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
           JOIN order_items i ON i.order_id = o.order_id JOIN sellers s ON s.seller_id = i.seller_id
           WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
SELECT seller_state, customer_state, {rdays('sum(dl)', 'count(dl)', 1)} AS avg_delay_days
FROM r GROUP BY seller_state, customer_state
"""

# DuckDB's PIVOT also orders the new columns by value and suffixes case clashes.
DELAY_HEATMAP_WIDE_SQL = f"""
PIVOT ({DELAY_HEATMAP_SQL.strip()}) ON customer_state USING first(avg_delay_days) GROUP BY seller_state
"""


# --------------------------------------------------------------------------- quantiles

def approx_delivery_quantiles(m, quantiles: tuple[float, float] = (0.5, 0.9),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile delivery days per customer state.

    ``percentile_approx`` keeps a bounded sketch per state, merged map-side, so no
    state's orders are gathered in one place; its rank error is 1/accuracy.
    """
    orders = (m.orders.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull()
                             & F.col("order_delivered_customer_date").isNotNull())
              .select("customer_id", delivery_micros().alias("delivery_us"))
              .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    days = F.col("delivery_us").cast("double") / float(DAY)
    q = F.percentile_approx(days, list(quantiles), accuracy)
    g = orders.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
    return g.select("customer_state", F.col("delivered_orders").cast("long"),
                    F.col("q")[0].alias("p50_delivery_days"), F.col("q")[1].alias("p90_delivery_days"))
