"""Customer analyses: RFM scoring, retention and purchase frequency.

People are ``customer_unique_id``; ``customer_id`` is issued per order. RFM tiles
rank every person, so they use the distributed tile operator rather than a window that
would pull all people into one task. The score direction of each tile is a preset, because
the analysis and the two report forms each rank a different end first:

========================  ==============================  ==========  ==========
scoring                   recency tiles order             frequency   monetary
========================  ==============================  ==========  ==========
``analysis``              last purchase desc, NULL first  ascending   ascending
``conventional``          last purchase asc, NULL first   ascending   ascending
``report``                last purchase desc, NULL first  descending  descending
``report_days``           recency days asc, NULL last     descending  descending
========================  ==============================  ==========  ==========

Every ordering ends with ``customer_unique_id`` ascending, so tiles are
deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import dec, mean, pct, rounded, sum_where
from ..functions.orders import is_active, micros_between, month_start
from ..functions.sqltext import rpct
from ..operators.ranking import falling, rising, small_total, with_ntiles
from ..operators.rollups import payments_by_order

DEFAULT_AS_OF = "2018-10-17"

# RFM segment labels, in rule order.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
RECENT = "Recent Customers"
AT_RISK = "At Risk"
CHURNED = "Churned"
POTENTIAL = "Potential Loyalists"

SCORINGS = ("analysis", "conventional", "report", "report_days")


def rfm_people(m, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per person with a paid active order: last purchase, distinct orders, total paid."""
    orders = m.orders.where(is_active()).select("order_id", "customer_id", "order_purchase_timestamp")
    people = m.customers.select("customer_id", "customer_unique_id")
    paid = payments_by_order(m.order_payments).select("order_id", "pay_total")
    g = (orders.join(paid, "order_id").join(people, "customer_id")
         .groupBy("customer_unique_id").agg(
             F.max("order_purchase_timestamp").alias("last_purchase"),
             F.count(F.lit(1)).alias("frequency"),  # one row per order: order ids are keys
             dec(F.sum("pay_total"), 30, 2).alias("monetary_x")))
    as_of_date = F.lit(dt.date.fromisoformat(as_of))
    return g.withColumn("recency_days", F.datediff(as_of_date, F.to_date("last_purchase")))


def segment(r: Column, f: Column, mo: Column) -> Column:
    """RFM segment, first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4) & (mo >= 4), CHAMPIONS)
            .when((r >= 3) & (f >= 3), LOYAL)
            .when((r >= 4) & (f <= 2), RECENT)
            .when((r <= 2) & (f >= 3) & (mo >= 3), AT_RISK)
            .when((r <= 2) & (f <= 2), CHURNED)
            .otherwise(POTENTIAL))


def _sort_values(scoring: str) -> tuple[Column, Column, Column]:
    """What recency, frequency and monetary tiles sort by."""
    last = micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "last_purchase")
    freq, money = F.col("frequency"), F.round(F.col("monetary_x"), 2)
    if scoring == "analysis":
        return falling(last, nulls_first=True), rising(freq), rising(money)
    if scoring == "conventional":
        return rising(last), rising(freq), rising(money)
    if scoring == "report":
        return falling(last, nulls_first=True), falling(freq), falling(F.col("monetary_x"))
    if scoring == "report_days":
        return rising(F.col("recency_days"), nulls_first=False), falling(freq), falling(money)
    raise ValueError(f"unknown scoring {scoring!r}; choose one of {SCORINGS}")


def scored_people(m, as_of: str = DEFAULT_AS_OF, scoring: str = "analysis") -> DataFrame:
    """People with r, f and m quintile scores and a segment."""
    recency, frequency, monetary = _sort_values(scoring)
    p = with_ntiles(rfm_people(m, as_of), "customer_unique_id",
                    [("r_score", 5, recency), ("f_score", 5, frequency), ("m_score", 5, monetary)])
    return p.withColumn("rfm_segment", segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_scores(m, as_of: str = DEFAULT_AS_OF, scoring: str = "analysis") -> DataFrame:
    """One row per person: recency days, frequency, monetary, quintile scores, their
    mean and a segment; sorted by the mean score descending."""
    p = scored_people(m, as_of, scoring)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return p.select(
        "customer_unique_id",
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("long"),
        rounded(F.col("monetary_x"), 2).alias("monetary"),
        "r_score", "f_score", "m_score",
        rounded(F.try_divide(dec(total, 10, 0), F.lit(3).cast("decimal(10,0)")), 2).alias("rfm_avg"),
        "rfm_segment",
    ).orderBy(F.col("rfm_avg").desc(), "customer_unique_id")


def rfm_scores_conventional(m, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM scores where 5 is best on every axis."""
    return rfm_scores(m, as_of, scoring="conventional")


def report_rfm_segments(m, as_of: str = DEFAULT_AS_OF, scoring: str = "report") -> DataFrame:
    """Per RFM segment: people, mean recency days, mean frequency and mean spend."""
    p = scored_people(m, as_of, scoring)
    money = F.round(F.col("monetary_x"), 2)
    g = p.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("recency_days").alias("rec_sum"), F.count("recency_days").alias("rec_n"),
        F.sum("frequency").alias("freq_sum"),
        dec(F.sum(money), 30, 2).alias("money_sum"))
    return g.select(
        "rfm_segment",
        F.col("n").cast("long").alias("customer_count"),
        mean(F.col("rec_sum"), F.col("rec_n"), 0).alias("avg_recency_days"),
        mean(F.col("freq_sum"), F.col("n"), 2).alias("avg_frequency"),
        mean(F.col("money_sum"), F.col("n"), 2, scale=2).alias("avg_monetary"),
    ).orderBy(F.col("avg_monetary").desc(), "rfm_segment")


def report_rfm_segments_days(m, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Segment summary with recency tiled on whole days."""
    return report_rfm_segments(m, as_of, scoring="report_days")


# --------------------------------------------------------------------------- retention

def orders_per_person(m) -> DataFrame:
    """customer_unique_id, n: distinct active orders per person with a customer record."""
    orders = m.orders.where(is_active()).select("order_id", "customer_id")
    people = m.customers.select("customer_id", "customer_unique_id")
    # Order ids and customer ids are keys, so each joined row is a distinct order.
    return (orders.join(people, "customer_id").groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("n")))


def _retention_totals(m) -> DataFrame:
    n = F.col("n")
    return orders_per_person(m).agg(
        F.count(F.lit(1)).alias("people"),
        sum_where(n == 1).alias("one_time"),
        sum_where(n >= 2).alias("repeat"),
        F.sum("n").alias("orders"),
        F.max("n").alias("max_n"))


def customer_retention(m) -> DataFrame:
    """One row of repeat-purchase figures over people with active orders."""
    g = _retention_totals(m)
    return g.select(
        F.col("people").cast("long").alias("total_unique_customers"),
        F.col("one_time").cast("long").alias("one_time_buyers"),
        F.col("repeat").cast("long").alias("repeat_buyers"),
        pct(F.col("repeat"), F.col("people"), 2).alias("repeat_purchase_rate_pct"),
        mean(F.col("orders"), F.col("people"), 3).alias("avg_orders_per_customer"),
        F.col("max_n").cast("long").alias("max_orders_single_customer"))


def report_customer_retention(m) -> DataFrame:
    """Report form of retention, without the maximum."""
    g = _retention_totals(m)
    return g.select(
        F.col("people").cast("long").alias("total_customers"),
        F.col("one_time").cast("long").alias("one_time_buyers"),
        F.col("repeat").cast("long").alias("repeat_buyers"),
        pct(F.col("repeat"), F.col("people"), 2).alias("repeat_rate_pct"),
        mean(F.col("orders"), F.col("people"), 3).alias("avg_orders_per_customer"))


def cohort_retention(m) -> DataFrame:
    """How many people of each first-purchase month order again, by months since then.

    Only active orders with a purchase time count. ``retention_pct`` is unrounded; months
    in which nobody of the cohort ordered have no row.
    """
    months = (m.orders.where(is_active() & F.col("order_purchase_timestamp").isNotNull())
              .select("customer_id", month_start().alias("month"))
              .join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
              .where("customer_unique_id is not null").select("customer_unique_id", "month").distinct()
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id"))))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_people"))
    # Everyone orders in their first month, so its count is the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_people"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_people",
                    (100 * F.col("active_people") / F.col("cohort_size")).alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


def order_frequency_distribution(m) -> DataFrame:
    """People by number of active orders, with each count's share of people."""
    g = orders_per_person(m).groupBy("n").agg(F.count(F.lit(1)).alias("people"))
    return g.select(
        F.col("n").cast("long").alias("order_count"),
        F.col("people").cast("long").alias("customers_with_n_orders"),
        pct(F.col("people"), small_total(F.col("people")), 2).alias("pct"),
    ).orderBy("order_count")


def approx_unique_buyers_by_month(m, lg_k: int = 14) -> DataFrame:
    """Per purchase month: exact distinct orders and a HyperLogLog estimate of
    distinct people. The sketch has 2^lg_k registers (relative standard error about
    1.04 / sqrt(2^lg_k), 0.8% at the default); sketches merge map-side, so no
    month's people are gathered in one place."""
    orders = (m.orders.where(is_active() & F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", month_start().alias("order_month")))
    people = m.customers.select("customer_id", "customer_unique_id")
    # Order ids and customer ids are keys: each joined row is one order, so the
    # exact order count needs no distinct aggregation next to the sketch.
    g = orders.join(people, "customer_id").groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).alias("approx_buyers"))
    return (g.select("order_month", F.col("orders").cast("long"), F.col("approx_buyers").cast("double"))
            .orderBy("order_month"))


# --------------------------------------------------------------------------- SQL statements

_PER_PERSON_SQL = """
pp AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
       FROM customers c JOIN market_orders o ON o.customer_id = c.customer_id
       WHERE o.order_status NOT IN ('canceled', 'unavailable') GROUP BY c.customer_unique_id)"""

ORDER_FREQUENCY_DISTRIBUTION_SQL = f"""
WITH {_PER_PERSON_SQL},
g AS (SELECT n, count(*) AS people FROM pp GROUP BY n)
SELECT n AS order_count, people AS customers_with_n_orders,
       {rpct('people', 'sum(people) OVER ()', 2)} AS pct
FROM g ORDER BY order_count
"""
