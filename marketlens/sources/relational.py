"""Relational databases as sink and source, over JDBC.

Each table is written in full (replace) with batched inserts, parents first, and
can be read back with a partitioned scan so that the read is spread over tasks.
The caller supplies the JDBC URL and connection properties (driver, user,
password); nothing is read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .tables import TABLE_SPECS, Marketplace

BATCH_ROWS = 5_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = BATCH_ROWS, mode: str = "overwrite") -> None:
    """Write ``df`` into ``table``, replacing it, in batches of ``batch_rows``."""
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_rows)
    df.write.mode(mode).jdbc(url, table, properties=opts)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` the scan is split into
    ``partitions`` range queries. Zone-less timestamps stay zone-less."""
    opts = dict(properties or {})
    opts["preferTimestampNTZ"] = "true"
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=opts)
    return spark.read.jdbc(url, table, properties=opts)


def write_relational(m: Marketplace, url: str, properties: dict[str, str] | None = None,
                     batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Copy the nine tables into a database, parents first, read each back and
    report rows written and read."""
    spark = m.spark
    results = []
    for spec in TABLE_SPECS:
        df = getattr(m, spec.name)
        written = df.count()
        write_jdbc(df, url, spec.source, properties, batch_rows)
        read = read_jdbc(spark, url, spec.source, properties).count()
        results.append((spec.source, written, read))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_written", T.LongType()),
                           T.StructField("rows_read", T.LongType())])
    return spark.createDataFrame(results, schema)
