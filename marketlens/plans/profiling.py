"""Data profiling: NULL shares per column, status mix, date coverage, the gap
between customer records and people, order frequency, payments and top states.

Every section is one aggregation pass over its tables; shares of a total use a
window over the handful of grouped rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact import count_where, dec, mean, pct, rounded
from ..functions.orders import is_active, month_start
from ..functions.sqltext import cents, rdiv, rmoney, rpct
from ..operators.ranking import small_total
from ..operators.rollups import payments_by_order
from ..sources.tables import SPECS_BY_NAME, TABLE_SPECS, Marketplace
from .customers import order_frequency_distribution

DEFAULT_YEARS = (2016, 2017, 2018)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column in schema order: type, NULL count, NULL share (2 places,
    0 for an empty table) and total rows; one scan of the table."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = counts.select(F.col("_total"), F.posexplode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("null_count")) for i, f in enumerate(fields)])).alias("pos", "v"))
    return rows.select(
        F.lit(table_name).alias("table_name"), "v.column_name", "v.data_type",
        F.col("v.null_count").cast("long").alias("null_count"),
        F.coalesce(pct(F.col("v.null_count"), F.col("_total"), 2), F.lit(0.0)).alias("null_pct"),
        F.col("_total").cast("long").alias("total_rows"),
    )


def null_profile_all(m: Marketplace) -> DataFrame:
    """``null_profile`` of all nine tables, under their stored names."""
    frames = [null_profile(df, SPECS_BY_NAME[name].source) for name, df in m.tables().items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def order_status_summary(m: Marketplace) -> DataFrame:
    """Orders per status as stored, with the share of all orders."""
    g = m.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    return g.select("order_status", F.col("count").cast("long"),
                    pct(F.col("count"), small_total(F.col("count")), 2).alias("pct")
                    ).orderBy(F.col("count").desc(), "order_status")


def date_coverage(m: Marketplace, years: tuple[int, ...] = DEFAULT_YEARS) -> DataFrame:
    """First and last purchase date, months with purchases, and orders per year."""
    ts = F.col("order_purchase_timestamp")
    o = m.orders.where(ts.isNotNull())
    return o.agg(
        F.to_date(F.min(ts)).alias("earliest_order"),
        F.to_date(F.max(ts)).alias("latest_order"),
        F.countDistinct(month_start(ts)).cast("long").alias("months_covered"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        *[count_where(F.year(ts) == y).cast("long").alias(f"orders_{y}") for y in years])


def customer_id_analysis(m: Marketplace) -> DataFrame:
    """Order-scoped customer records against distinct people."""
    c = m.customers
    g = c.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("ids"),
              F.countDistinct("customer_unique_id").alias("people"))
    return g.select(F.col("rows").cast("long").alias("total_customer_id_rows"),
                    F.col("ids").cast("long").alias("distinct_customer_ids"),
                    F.col("people").cast("long").alias("distinct_unique_customers"),
                    (F.col("rows") - F.col("people")).cast("long").alias("extra_ids_due_to_repeat_buyers"))


def payment_analysis(m: Marketplace) -> DataFrame:
    """Payments per type (all rows, any order): count, value, means and share."""
    p = m.order_payments
    g = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n"), dec(F.sum("payment_value"), 30, 2).alias("value"),
        F.sum("payment_installments").alias("inst_sum"), F.count("payment_installments").alias("inst_n"))
    return g.select(
        "payment_type", F.col("n").cast("long").alias("transaction_count"),
        rounded(F.col("value"), 2).alias("total_value"),
        mean(F.col("value"), F.col("n"), 2, scale=2).alias("avg_value"),
        mean(F.col("inst_sum"), F.col("inst_n"), 1).alias("avg_installments"),
        pct(F.col("n"), small_total(F.col("n")), 1).alias("pct_of_transactions"),
        F.col("value").alias("_value"),
    ).orderBy(F.col("_value").desc(), "payment_type").drop("_value")


def top_states(m: Marketplace, n: int = 10) -> DataFrame:
    """The ``n`` customer states with the most active paid orders."""
    orders = m.orders.where(is_active()).select("order_id", "customer_id")
    people = m.customers.select("customer_id", "customer_state", "customer_unique_id")
    paid = payments_by_order(m.order_payments).select("order_id", "pay_rows", "pay_total")
    g = (orders.join(paid, "order_id").join(people, "customer_id")
         .groupBy("customer_state").agg(
             F.count(F.lit(1)).alias("total_orders"),  # one row per order
             F.countDistinct("customer_unique_id").alias("unique_customers"),
             dec(F.sum("pay_total"), 30, 2).alias("gmv"), F.sum("pay_rows").alias("rows")))
    return (g.orderBy(F.col("total_orders").desc(), "customer_state").limit(n)
            .select("customer_state", F.col("total_orders").cast("long"),
                    F.col("unique_customers").cast("long"),
                    rounded(F.col("gmv"), 0).alias("total_gmv"),
                    mean(F.col("gmv"), F.col("rows"), 2, scale=2).alias("avg_order_value")))


PROFILE_SECTIONS = {
    "order_status_summary": order_status_summary,
    "date_coverage": date_coverage,
    "customer_id_analysis": customer_id_analysis,
    "order_frequency_distribution": order_frequency_distribution,
    "payment_analysis": payment_analysis,
    "top_states": top_states,
}


# --------------------------------------------------------------------------- SQL statements

def _null_profile_sql() -> str:
    parts = []
    for spec in TABLE_SPECS:
        for i, f in enumerate(spec.schema.fields):
            parts.append(
                f"SELECT '{spec.source}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
                f"coalesce({rpct(f'count(*) FILTER (WHERE {f.name} IS NULL)', 'count(*)', 2)}, 0.0) AS null_pct, "
                f"count(*) AS total_rows FROM {spec.source}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

PAYMENT_ANALYSIS_SQL = f"""
WITH g AS (SELECT payment_type, count(*) AS n, sum({cents('payment_value')}) AS v,
                  sum(payment_installments) AS i, count(payment_installments) AS inn
           FROM order_payments GROUP BY payment_type)
SELECT payment_type, n AS transaction_count, CAST(v AS DOUBLE) / 100 AS total_value,
       {rmoney('v', 'n', 2)} AS avg_value, {rdiv('i', 'inn', 1)} AS avg_installments,
       {rpct('n', 'sum(n) OVER ()', 1)} AS pct_of_transactions
FROM g ORDER BY v DESC, payment_type
"""

TOP_STATES_SQL = f"""
SELECT c.customer_state, count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT c.customer_unique_id) AS unique_customers,
       {rmoney(f"sum({cents('p.payment_value')})", '1', 0)} AS total_gmv,
       {rmoney(f"sum({cents('p.payment_value')})", 'count(*)', 2)} AS avg_order_value
FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN order_payments p ON p.order_id = o.order_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY c.customer_state ORDER BY total_orders DESC, c.customer_state LIMIT 10
"""
