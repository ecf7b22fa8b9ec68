"""Batch jobs that load the tables, run named sets of analyses and write their
results: the analysis run, the report exports, profiling, the dashboard extract,
the mart snapshot and mart publication.

Each job writes one output per dataset under a target folder (Parquet, replaced
in full) and returns a small status table; one failing dataset is recorded and
the others still run. Results are written by the executors; only row counts and
statuses come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import store
from ..sources.files import read_source, write_table
from ..sources.tables import FOREIGN_KEYS, TABLE_SPECS, Marketplace, TableSpec
from . import customers, dashboards, delivery, marts, profiling, quality, revenue, sellers
from .mart_views import MART_VIEWS, create_views

log = logging.getLogger(__name__)

PROJECT = "marketlens"

_STATUS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType())])


def _status_frame(spark: SparkSession, rows, names: tuple[str, str, str]) -> DataFrame:
    df = spark.createDataFrame(rows, _STATUS_SCHEMA)
    return df.toDF(*names)


def run_datasets(spark: SparkSession, datasets: list[tuple[str, Callable[[], DataFrame]]],
                 target: str) -> list[tuple[str, int | None, str]]:
    """Build and write each named dataset to ``<target>/<name>``; a failure is
    logged and recorded as ('failed', NULL rows) and the rest continue."""
    results = []
    for name, build in datasets:
        try:
            rows = write_table(build(), f"{target.rstrip('/')}/{name}")
            results.append((name, rows, "ok"))
        except Exception as err:  # one broken dataset must not stop the run
            log.warning("dataset %s failed: %s", name, err)
            results.append((name, None, "failed"))
    return results


# --------------------------------------------------------------------------- load

def load_dataset(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "csv",
                 expected: dict[str, int] | None = None) -> DataFrame:
    """Load the nine sources (parents first) with declared schemas, replacing each
    target table, and report per-table status; a missing source is reported and
    skipped. Row counts are then validated against ``expected`` and written to
    ``<target_dir>/_row_counts``.

    A rerun replaces every table, so stopping and rerunning gives the same tables.
    """
    results, loaded = [], {}
    for spec in TABLE_SPECS:
        df = read_source(spark, source_dir, spec, fmt)
        if df is None:
            log.warning("source %s is missing; skipped", spec.source)
            results.append((spec.source, None, "missing"))
            continue
        path = f"{target_dir.rstrip('/')}/{spec.source}"
        rows = write_table(df, path)
        loaded[spec.source] = spark.read.parquet(path)
        results.append((spec.source, rows, "loaded"))
    checks = quality.validate_row_counts(spark, loaded, expected)
    write_table(checks, f"{target_dir.rstrip('/')}/_row_counts")
    return _status_frame(spark, results, ("table_name", "rows", "status"))


def _broken_rows(spec: TableSpec, accepted: dict[str, DataFrame], rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``rows`` without a null or range fault, and ``_row, reason`` of those with one or of orphans."""
    missing = F.lit(False)
    for column in (*spec.key, *spec.not_null):
        missing = missing | F.col(column).isNull()
    reason = F.when(missing, "null")
    if spec.name == "order_reviews":
        reason = reason.when(~F.col("review_score").between(1, 5), "range")
    sound, broken = rows.where(reason.isNull()), rows.select("_row", reason.alias("reason")).where("reason is not null")
    orphans = [sound.where(F.col(column).isNotNull()).select("_row", column)
               .join(accepted[parent].select(F.col(parent_key).alias("_parent")), F.col(column) == F.col("_parent"), "left_anti").select("_row")
               for child, column, parent, parent_key in FOREIGN_KEYS if child == spec.name]
    if orphans:
        broken = broken.unionByName(reduce(DataFrame.unionByName, orphans).distinct().withColumn("reason", F.lit("orphan")))
    return sound, broken


def load_with_constraints(m: Marketplace, target: str) -> DataFrame:
    """Load the tables, parents first, with only the rows that keep the declared constraints.

    A row is rejected for the first reason that applies: ``null`` in a key or required
    column, a review score out of ``range``, an ``orphan`` of an accepted parent row, or a
    ``duplicate`` of an accepted key. Accepted rows go to ``<target>/<table>``, rejected ones
    with their reason to ``<target>/quarantine/<table>``. Returns row counts per table.
    """
    accepted, counts = {}, []
    for spec in TABLE_SPECS:
        # Stored with row numbers, so that the checks shuffle numbers and keys, not whole rows.
        rows = store(getattr(m, spec.name).select(*spec.schema.names, F.monotonically_increasing_id().alias("_row")), f"numbered_{spec.source}")
        sound, broken = _broken_rows(spec, accepted, rows)
        rejected = store(broken, f"broken_{spec.source}")
        if spec.key:
            # Each key's lowest number wins, found without gathering a key's rows.
            keyed = sound.select("_row", *spec.key).join(rejected, "_row", "left_anti")
            repeated = store(keyed.groupBy(*spec.key).agg(F.min("_row").alias("_winner"), F.count(F.lit(1)).alias("_n"))
                             .where("_n > 1").drop("_n"), f"repeated_{spec.source}")
            lost = keyed.join(repeated, list(spec.key)).where("_row <> _winner").select("_row", F.lit("duplicate").alias("reason"))
            rejected = rejected.unionByName(store(lost, f"duplicate_{spec.source}"))
        path, aside = f"{target.rstrip('/')}/{spec.source}", f"{target.rstrip('/')}/quarantine/{spec.source}"
        n_accepted = write_table(rows.join(rejected, "_row", "left_anti").drop("_row"), path)
        write_table(rows.join(rejected, "_row").drop("_row"), aside)
        accepted[spec.name] = m.spark.read.schema(spec.schema).parquet(path)
        counts.append(rejected.agg(
            F.lit(spec.source).alias("table_name"), (F.count(F.lit(1)) + F.lit(n_accepted).cast("long")).alias("rows_read"),
            F.lit(n_accepted).cast("long").alias("rows_accepted"),
            *(F.count_if(F.col("reason") == r).alias(f"{r}_rows") for r in ("null", "range", "orphan", "duplicate"))))
    return reduce(DataFrame.unionByName, counts)


# --------------------------------------------------------------------------- analyses

def analysis_datasets(m: Marketplace, as_of: str = customers.DEFAULT_AS_OF):
    """The eight core analyses, in their customary order."""
    return [
        ("monthly_gmv", lambda: revenue.monthly_gmv(m)),
        ("category_revenue", lambda: revenue.category_revenue(m)),
        ("delivery_by_state", lambda: delivery.delivery_by_state(m)),
        ("review_vs_delay", lambda: delivery.review_vs_delay(m)),
        ("seller_ranking", lambda: sellers.seller_ranking(m)),
        ("rfm_scores", lambda: customers.rfm_scores(m, as_of)),
        ("customer_retention", lambda: customers.customer_retention(m)),
        ("freight_by_state", lambda: revenue.freight_by_state(m)),
    ]


def run_analyses(m: Marketplace, target: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    """Run the eight core analyses and write each; returns analysis, rows, status."""
    results = run_datasets(m.spark, analysis_datasets(m, as_of), target)
    return _status_frame(m.spark, results, ("analysis", "rows", "status"))


# --------------------------------------------------------------------------- reports

def report_datasets(m: Marketplace, compact: bool = False):
    """Dataset name and builder of each report dataset, in report order."""
    if compact:
        return [
            ("1_Monthly_GMV", lambda: revenue.report_monthly_gmv(m)),
            ("2_Category_Revenue", lambda: revenue.report_category_revenue(m)),
            ("3_Delivery_By_State", lambda: delivery.report_delivery_by_state(m)),
            ("4_Review_vs_Delay", lambda: delivery.report_review_vs_delay_plain(m)),
            ("5_Seller_Performance", lambda: sellers.report_seller_performance(m)),
            ("6_RFM_Segments", lambda: customers.report_rfm_segments_days(m)),
        ]
    return [
        ("1_Monthly_GMV", lambda: revenue.report_monthly_gmv(m)),
        ("2_Category_Revenue", lambda: revenue.report_category_revenue(m)),
        ("3_Delivery_By_State", lambda: delivery.report_delivery_by_state(m)),
        ("4_Review_vs_Delay", lambda: delivery.report_review_vs_delay(m)),
        ("5_Seller_Performance", lambda: sellers.report_seller_performance(m)),
        ("6_RFM_Segments", lambda: customers.report_rfm_segments(m)),
        ("7_Customer_Retention", lambda: customers.report_customer_retention(m)),
        ("8_Freight_By_State", lambda: revenue.report_freight_by_state(m)),
    ]


def report_manifest(spark: SparkSession, results, generated_at: dt.datetime,
                    author: str | None = None, compact: bool = False) -> tuple[DataFrame, DataFrame]:
    """The manifest (dataset, rows, status, plus a Summary row) and its
    field/value metadata."""
    rows = list(results) + [("Summary", len(results), "ok")]
    manifest = _status_frame(spark, rows, ("dataset", "rows", "status"))
    fields = [("project", PROJECT), ("dataset", "marketplace"),
              ("generated_at", generated_at.isoformat(timespec="seconds"))]
    if compact:
        fields += [("query_count", str(len(results))), ("author", author)]
    meta = spark.createDataFrame(fields, "field string, value string")
    return manifest, meta


def export_report(m: Marketplace, target: str, compact: bool = False, author: str | None = None,
                  generated_at: dt.datetime | None = None) -> DataFrame:
    """Write every report dataset under ``target`` plus ``_manifest`` and
    ``_manifest_fields``; returns the manifest."""
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    results = run_datasets(m.spark, report_datasets(m, compact), target)
    manifest, meta = report_manifest(m.spark, results, generated_at, author, compact)
    write_table(manifest, f"{target.rstrip('/')}/_manifest")
    write_table(meta, f"{target.rstrip('/')}/_manifest_fields")
    return manifest


# --------------------------------------------------------------------------- profiling

def profile_dataset(m: Marketplace, target: str) -> DataFrame:
    """Run the profiling sections and write each; returns section, rows."""
    datasets = [(name, (lambda f=fn: f(m))) for name, fn in profiling.PROFILE_SECTIONS.items()]
    results = run_datasets(m.spark, datasets, target)
    return _status_frame(m.spark, results, ("section", "rows", "status")).select("section", "rows")


# --------------------------------------------------------------------------- marts

def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four marts over the tables stored under ``folder`` as temporary views,
    replacing earlier definitions, and list those registered.

    Every query of a view reads the files that the tables have at that moment.
    """
    create_views(spark, folder)
    return list_marts(spark)


def list_marts(spark: SparkSession) -> DataFrame:
    """The published marts that are currently registered, by name."""
    views = spark.sql("SHOW VIEWS").select(F.col("viewName").alias("view_name"))
    return views.where(F.col("view_name").isin(*MART_VIEWS)).orderBy("view_name")


def snapshot_marts(m: Marketplace, target: str) -> DataFrame:
    """Freeze the four marts under ``target``; the order mart is partitioned by
    order year (orders without a purchase time land in the NULL partition).
    A rerun replaces the extract."""
    base = target.rstrip("/")
    results = [
        ("orders_full", write_table(marts.orders_full(m), f"{base}/orders_full", ["order_year"])),
        ("seller_metrics", write_table(marts.seller_metrics(m), f"{base}/seller_metrics")),
        ("category_performance", write_table(marts.category_performance(m), f"{base}/category_performance")),
        ("geo_orders", write_table(marts.geo_orders(m), f"{base}/geo_orders")),
    ]
    return m.spark.createDataFrame(results, "mart string, rows bigint")


def dashboard_extract(m: Marketplace, target: str) -> DataFrame:
    """Build the four marts once (written under ``<target>/_marts``), derive every
    dashboard dataset from them, and write each; returns dataset, rows."""
    spark = m.spark
    base = target.rstrip("/")
    frames = {
        "orders_full": marts.orders_full_frame(m),
        "seller_metrics": marts.seller_metrics_frame(m),
        "category_performance": marts.category_performance_frame(m),
        "geo_orders": marts.geo_orders(m),
    }
    stored = {}
    for name, df in frames.items():
        write_table(df, f"{base}/_marts/{name}")
        stored[name] = spark.read.parquet(f"{base}/_marts/{name}")
    v1, v2, v3, v4 = (stored["orders_full"], stored["seller_metrics"], stored["category_performance"],
                      stored["geo_orders"])
    datasets = [
        ("executive_kpis", lambda: dashboards.executive_kpis(v1)),
        ("monthly_gmv_line", lambda: dashboards.monthly_gmv_line(v1)),
        ("state_map", lambda: dashboards.state_map(v4)),
        ("top_categories", lambda: dashboards.top_categories(v3)),
        ("on_time_by_state", lambda: dashboards.on_time_by_state(v1)),
        ("delay_heatmap", lambda: delivery.delay_heatmap(m)),
        ("review_histogram", lambda: dashboards.review_histogram(v1)),
        ("delay_score_trend", lambda: dashboards.delay_score_trend(v1)),
        ("category_scores", lambda: dashboards.category_scores(v3)),
        ("seller_quadrants", lambda: dashboards.seller_quadrants(v2)),
        ("top_sellers", lambda: dashboards.top_sellers(v2)),
    ]
    results = run_datasets(spark, datasets, base)
    return _status_frame(spark, results, ("dataset", "rows", "status")).select("dataset", "rows")


# --------------------------------------------------------------------------- SQL statements
# Each job's status table, stated as the row counts of the plain-SQL statement of
# every dataset it writes.

def _counts_sql(name_col: str, items: list[tuple[str, str]], status: str | None = None) -> str:
    status_col = f", '{status}' AS status" if status else ""
    parts = [f"SELECT '{name}' AS {name_col}, (SELECT count(*) FROM ({sql.strip()})) AS rows{status_col}"
             for name, sql in items]
    return "\nUNION ALL\n".join(parts)


DASHBOARD_EXTRACT_SQL = _counts_sql("dataset", [
    ("executive_kpis", dashboards.EXECUTIVE_KPIS_SQL), ("monthly_gmv_line", dashboards.MONTHLY_GMV_LINE_SQL),
    ("state_map", dashboards.STATE_MAP_SQL), ("top_categories", dashboards.TOP_CATEGORIES_SQL),
    ("on_time_by_state", dashboards.ON_TIME_BY_STATE_SQL), ("delay_heatmap", delivery.DELAY_HEATMAP_SQL),
    ("review_histogram", dashboards.REVIEW_HISTOGRAM_SQL), ("delay_score_trend", dashboards.DELAY_SCORE_TREND_SQL),
    ("category_scores", dashboards.CATEGORY_SCORES_SQL), ("seller_quadrants", dashboards.SELLER_QUADRANTS_SQL),
    ("top_sellers", dashboards.TOP_SELLERS_SQL),
])

LOAD_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.source}' AS table_name, count(*) AS rows, 'loaded' AS status FROM {spec.source}"
    for spec in TABLE_SPECS)

PUBLISH_MARTS_SQL = " UNION ALL ".join(f"SELECT '{name}' AS view_name" for name in sorted(MART_VIEWS))
