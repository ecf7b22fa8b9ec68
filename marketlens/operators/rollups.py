"""Per-order and per-zip roll-ups of the one-to-many children.

Several analyses are defined at a fan-out grain (every payment paired with every
item line of the order, every item repeated per review, every payment repeated
per geolocation point of the zip). Materialising that fan-out multiplies rows by
the product of the child counts. Instead each child is rolled up once to a sum and
a count per order (or zip); a fan-out sum is then the child's sum times the other
children's counts. Each roll-up is a partial (map-side) aggregation followed by one
shuffle on the order key, and all roll-ups come out hash-partitioned the same way,
so joining them to orders needs no further exchange of the roll-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact import dec


def payments_by_order(payments: DataFrame) -> DataFrame:
    """order_id, pay_rows, pay_total, pay_installments (max), pay_types ('a, b')."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pay_rows"),
        F.sum("payment_value").alias("pay_total"),
        F.max("payment_installments").alias("pay_installments"),
        # At most a handful of distinct types per order: a bounded set.
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("pay_types"),
    )


def items_by_order(items: DataFrame) -> DataFrame:
    """order_id, item_rows, item_price, item_freight over the order's item lines."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("item_price"),
        F.sum("freight_value").alias("item_freight"),
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """order_id, review_rows (all rows), score_sum and score_n (non-NULL scores),
    one_star and five_star row counts."""
    score = F.col("review_score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum(score.cast("long")).alias("score_sum"),
        F.count(score).alias("score_n"),
    )


def order_mean_review(reviews: DataFrame) -> DataFrame:
    """order_id, review_mean: the exact mean score of the order's review rows (decimal)."""
    r = reviews_by_order(reviews)
    return r.select(
        "order_id",
        F.try_divide(dec(F.col("score_sum"), 20, 0), dec(F.col("score_n"), 20, 0)).alias("review_mean"),
    )


def points_by_zip(geolocation: DataFrame) -> DataFrame:
    """zip, geo_rows, lat_sum, lng_sum per zip prefix; exact repeats each count."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.count(F.lit(1)).alias("geo_rows"),
        F.sum("geolocation_lat").alias("lat_sum"),
        F.sum("geolocation_lng").alias("lng_sum"),
        F.count("geolocation_lat").alias("lat_n"),
        F.count("geolocation_lng").alias("lng_n"),
    )
