"""Ad-hoc SQL over the marketplace tables and marts.

Tables are registered as temporary views under their stored names
(``customers``, ``market_orders``, ...) and the marts under their published
names, so users can query them in Spark SQL; Catalyst plans such a query exactly
like the equivalent DataFrame code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SPECS_BY_NAME, TABLE_SPECS, Marketplace


def register_tables(m: Marketplace) -> list[str]:
    """Register the nine tables as temporary views; returns their names."""
    names = []
    for name, df in m.tables().items():
        view = SPECS_BY_NAME[name].source
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def list_views(spark: SparkSession) -> DataFrame:
    """Temporary views of the session, by name."""
    return spark.sql("SHOW VIEWS").select("viewName").orderBy("viewName")


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run caller-supplied Spark SQL text over the registered views."""
    return spark.sql(text)


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create ``database`` if needed and (re)create the nine tables in it as empty
    Parquet tables with the declared schemas, stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for spec in TABLE_SPECS:
        name = f"{database}.{spec.source}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        path = f"{location.rstrip('/')}/{spec.source}"
        spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet", schema=spec.schema)
        names.append(name)
    return names


def save_bucketed_tables(m: Marketplace, database: str, location: str, buckets: int) -> DataFrame:
    """Save the nine tables in ``database``, those with an ``order_id`` bucketed and sorted by it.

    Orders, items, payments and reviews then meet bucket by bucket: their joins and roll-ups by
    order shuffle nothing. Choose ``buckets`` so that one bucket of the largest table fits a task. A
    table's rows are written to a folder of their own under ``location`` before the table
    changes over to them; a failed write leaves the earlier table. Returns table_name, buckets, rows.
    """
    spark = m.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    saved = []
    for name, df in m.tables().items():
        source = SPECS_BY_NAME[name].source
        new = f"{source}_{uuid.uuid4().hex[:12]}"
        by_order = "order_id" in df.columns
        # Rows are dealt as the buckets will be, so each bucket is one file.
        writer = (df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
                  if by_order else df.write)
        writer.format("parquet").option("path", f"{location.rstrip('/')}/{new}").saveAsTable(f"{database}.{new}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{source}")  # its files stay
        spark.sql(f"ALTER TABLE {database}.{new} RENAME TO {database}.{source}")
        saved.append((source, buckets if by_order else None, spark.table(f"{database}.{source}").count()))
    return spark.createDataFrame(saved, "table_name string, buckets int, rows bigint")


def saved_marketplace(spark: SparkSession, database: str) -> Marketplace:
    """The nine tables of ``database``, for any analysis."""
    return Marketplace(**{spec.name: spark.table(f"{database}.{spec.source}") for spec in TABLE_SPECS})
