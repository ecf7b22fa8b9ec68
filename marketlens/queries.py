"""Every analysis and job as a function of ``(spark, data_dir)``.

``data_dir`` holds the nine marketplace tables as ``<name>.parquet``. Each function
reads them lazily and returns its result as a DataFrame with default parameters;
nothing is collected. Jobs that write outputs put them in a fresh folder under the
session's checkpoint folder (shared storage on a cluster) and return their status
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import (catalog, customers, dashboards, delivery, delivery_risk, jobs, marts, profiling, quality, revenue,
                    reviews, sellers)
from .plans.mart_views import MART_VIEWS, create_views
from .session import store, work_dir
from .sources import review_files
from .sources.tables import ORDER_REVIEWS, ORDERS, Marketplace, read_marketplace, read_present_tables, stream_path
from .streaming import orders as order_streams
from .streaming import reviews as review_streams


def _m(spark: SparkSession, data_dir: str) -> Marketplace:
    return read_marketplace(spark, data_dir)


# Revenue ---------------------------------------------------------------------------------
def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_gmv(_m(spark, data_dir))


def monthly_gmv_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_gmv_dedup(_m(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_revenue(_m(spark, data_dir))


def category_revenue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.category_revenue_dedup(_m(spark, data_dir))


def freight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.freight_by_state(_m(spark, data_dir))


# Delivery --------------------------------------------------------------------------------
def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_by_state(_m(spark, data_dir))


def review_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.review_vs_delay(_m(spark, data_dir))


def one_star_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.one_star_lift(_m(spark, data_dir))


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delay_heatmap(_m(spark, data_dir))


def delay_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delay_heatmap_wide(_m(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.approx_delivery_quantiles(_m(spark, data_dir))


# Sellers ---------------------------------------------------------------------------------
def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_ranking(_m(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_concentration(_m(spark, data_dir))


# Customers -------------------------------------------------------------------------------
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_m(spark, data_dir))


def rfm_scores_conventional(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores_conventional(_m(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(_m(spark, data_dir))


def approx_unique_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_unique_buyers_by_month(_m(spark, data_dir))


# Marts -----------------------------------------------------------------------------------
def orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.orders_full(_m(spark, data_dir))


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.seller_metrics(_m(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_performance(_m(spark, data_dir))


def geo_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.geo_orders(_m(spark, data_dir))


def geo_orders_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.geo_orders_centroid(_m(spark, data_dir))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.zip_centroids(_m(spark, data_dir).geolocation)


# Dashboards ------------------------------------------------------------------------------
def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.executive_kpis(marts.orders_full_frame(_m(spark, data_dir)))


def monthly_gmv_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.monthly_gmv_line(marts.orders_full_frame(_m(spark, data_dir)))


def state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.state_map(marts.geo_orders(_m(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.top_categories(marts.category_performance_frame(_m(spark, data_dir)))


def on_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.on_time_by_state(marts.orders_full_frame(_m(spark, data_dir)))


def review_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.review_histogram(marts.orders_full_frame(_m(spark, data_dir)))


def delay_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.delay_score_trend(marts.orders_full_frame(_m(spark, data_dir)))


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.category_scores(marts.category_performance_frame(_m(spark, data_dir)))


def seller_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.seller_quadrants(store(marts.seller_metrics_frame(_m(spark, data_dir), quartiles=False), "seller_metrics"))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.top_sellers(marts.seller_metrics_frame(_m(spark, data_dir), quartiles=False))


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.state_concentration(marts.orders_full_frame(_m(spark, data_dir)))


def delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.delivery_trend(marts.orders_full_frame(_m(spark, data_dir)))


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.sellers_by_state(marts.seller_metrics_frame(_m(spark, data_dir), quartiles=False))


# Causes and behaviour --------------------------------------------------------------------
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_m(spark, data_dir))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.late_delivery_causes(_m(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.freight_by_distance(_m(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.complaint_words(_m(spark, data_dir))


# Quality and profiling -------------------------------------------------------------------
def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_keys(_m(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_columns(_m(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_references(_m(spark, data_dir))


def validate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_row_counts(spark, read_present_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile_all(_m(spark, data_dir))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_status_summary(_m(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_coverage(_m(spark, data_dir))


def customer_id_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.customer_id_analysis(_m(spark, data_dir))


def order_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_frequency_distribution(_m(spark, data_dir))


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.payment_analysis(_m(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_states(_m(spark, data_dir))


# Report datasets -------------------------------------------------------------------------
def report_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.report_monthly_gmv(_m(spark, data_dir))


def report_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.report_category_revenue(_m(spark, data_dir))


def report_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.report_delivery_by_state(_m(spark, data_dir))


def report_review_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.report_review_vs_delay(_m(spark, data_dir))


def report_review_vs_delay_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.report_review_vs_delay_plain(_m(spark, data_dir))


def report_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.report_seller_performance(_m(spark, data_dir))


def report_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.report_rfm_segments(_m(spark, data_dir))


def report_rfm_segments_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.report_rfm_segments_days(_m(spark, data_dir))


def report_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.report_customer_retention(_m(spark, data_dir))


def report_freight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.report_freight_by_state(_m(spark, data_dir))


# Jobs that write -------------------------------------------------------------------------
def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables as sources into a fresh target folder."""
    return jobs.load_dataset(spark, data_dir, work_dir(spark, "load_dataset"), fmt="parquet")


def load_with_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables into a fresh folder, setting aside rows that break a constraint."""
    return jobs.load_with_constraints(_m(spark, data_dir), work_dir(spark, "load_with_constraints"))


def import_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored raw review files into a fresh folder."""
    return review_files.import_review_files(
        spark.read.parquet(f"{data_dir}/review_files.parquet"), work_dir(spark, "import_review_files"))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored orders and score the new ones among them, keeping the model in a fresh folder."""
    return delivery_risk.late_delivery_risk(_m(spark, data_dir), work_dir(spark, "late_delivery_risk"))


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_report(_m(spark, data_dir), work_dir(spark, "export_report"))


def export_report_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_report(_m(spark, data_dir), work_dir(spark, "export_report_compact"), compact=True)


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_analyses(_m(spark, data_dir), work_dir(spark, "run_analyses"))


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.profile_dataset(_m(spark, data_dir), work_dir(spark, "profile_dataset"))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dashboard_extract(_m(spark, data_dir), work_dir(spark, "dashboard_extract"))


def snapshot_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.snapshot_marts(_m(spark, data_dir), work_dir(spark, "snapshot_marts"))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_marts(spark, data_dir)


def save_bucketed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tables in a database, bucketed by order for joins without a shuffle."""
    buckets = max(1, spark.sparkContext.defaultParallelism)
    return catalog.save_bucketed_tables(_m(spark, data_dir), "marketlens", work_dir(spark, "bucketed"), buckets)


# Streams ---------------------------------------------------------------------------------
def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored orders as a stream into a fresh order table."""
    base = work_dir(spark, "order_stream_ingest")
    return order_streams.ingest_orders(spark, stream_path(data_dir, ORDERS),
                                       f"{base}/orders", f"{base}/quarantine", f"{base}/checkpoint")


def streaming_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored orders into monthly figures, joined to the stored payments and items."""
    base, m = work_dir(spark, "streaming_monthly_gmv"), _m(spark, data_dir)
    return order_streams.stream_monthly_gmv(spark, stream_path(data_dir, ORDERS), m.order_payments, m.order_items,
                                            f"{base}/state", f"{base}/checkpoint")


def streaming_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored reviews into daily figures."""
    base = work_dir(spark, "streaming_review_scores")
    return review_streams.stream_review_scores(spark, stream_path(data_dir, ORDER_REVIEWS),
                                               f"{base}/daily", f"{base}/quarantine", f"{base}/checkpoint")


# SQL -------------------------------------------------------------------------------------
STATUS_BY_MONTH_SQL = """
SELECT date_trunc('month', order_purchase_timestamp) AS month, order_status, count(*) AS orders
FROM market_orders GROUP BY 1, 2 ORDER BY 1, 2
"""


def run_sql(spark: SparkSession, data_dir: str, text: str = STATUS_BY_MONTH_SQL) -> DataFrame:
    """Run the caller's SQL text over the tables and those marts that it names."""
    catalog.register_tables(_m(spark, data_dir))
    create_views(spark, data_dir, [name for name in MART_VIEWS if name in text.lower()])
    return catalog.run_sql(spark, text)
