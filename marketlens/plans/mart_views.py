"""The BI marts as views whose text Spark reads anew for every query.

A view over a DataFrame keeps the list of files that its tables had when it was made. These
views name the tables' folders in SQL text, so each query lists the files that are there now.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import SparkSession

from ..sources.tables import TABLE_SPECS, table_path

MART_VIEWS = ("v_orders_full", "v_seller_metrics", "v_category_performance", "v_geo_orders")

_TIMES = {
    "purchase": "o.order_purchase_timestamp", "carrier": "o.order_delivered_carrier_date",
    "delivery": "o.order_delivered_customer_date", "estimate": "o.order_estimated_delivery_date",
}


def _durations() -> dict[str, str]:
    """Wall-clock time between two moments of an order ``o``, in microseconds and in days."""
    found = {}
    for a, start in _TIMES.items():
        for b, end in _TIMES.items():
            micros = f"CAST(CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(24, 6)) * 1000000 AS BIGINT)"
            found |= {f"micros_from_{a}_to_{b}": micros, f"days_from_{a}_to_{b}": f"CAST({micros} AS DOUBLE) / 86400000000D"}
    return found


def view_text(name: str, folder: str) -> str:
    """The SQL of a mart over the Parquet tables stored under ``folder``."""
    tables = {spec.name: "parquet.`" + table_path(folder, spec).replace("`", "``") + "`" for spec in TABLE_SPECS}
    text = files(__package__).joinpath("views", f"{name}.sql").read_text("utf-8")
    return text.format(**tables, **_durations())


def create_views(spark: SparkSession, folder: str, names: Iterable[str] = MART_VIEWS) -> None:
    """Register the named marts over the tables under ``folder``, replacing earlier ones."""
    for name in names:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_text(name, folder)}")
