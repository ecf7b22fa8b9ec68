"""Streaming order ingest and a continuously maintained monthly GMV.

Orders arrive as files in any order, late ones included, and an order may arrive
more than once. Nothing is dropped for lateness, so there is no watermark: the
set of order ids already seen is kept in the streaming state store (RocksDB by
default, so the state lives on local disk per task and is checkpointed, not held
on the heap). Progress and state are checkpointed; the file sink commits each
micro-batch atomically, so a restart at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.exact import dec, mean, rounded
from ..functions.orders import is_active, month_start
from ..operators.rollups import items_by_order, payments_by_order
from ..plans.revenue import MONTHLY_GMV_DEDUP_SQL
from ..session import store
from ..sources.tables import ORDERS

#: What the monthly figures add up from.
PAID_SCHEMA = "order_month date, customer_id string, orders long, paid decimal(30,2)"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB. Takes effect for queries started afterwards
    that have no checkpoint yet (a checkpoint keeps the provider it began with)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def order_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Orders read as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(ORDERS.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _complete(df: DataFrame) -> F.Column:
    return (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
            & F.col("order_status").isNotNull())


def start_order_ingest(spark: SparkSession, source_dir: str, target_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Start the ingest: complete rows go to ``target_dir`` once per order id (the
    first arrival), rows missing order_id, customer_id or order_status go to
    ``quarantine_dir``. Returns the two running queries."""
    use_rocksdb_state(spark)
    stream = order_stream(spark, source_dir, files_per_batch)
    ok = _complete(stream)
    kept = stream.where(ok).dropDuplicates(["order_id"])
    rejected = stream.where(~ok | ok.isNull())
    ck = checkpoint_dir.rstrip("/")

    def sink(df, path, name):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{ck}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start(path)

    return [sink(kept, target_dir, "orders"), sink(rejected, quarantine_dir, "quarantine")]


def ingest_orders(spark: SparkSession, source_dir: str, target_dir: str, quarantine_dir: str,
                  checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest everything available now, wait for it, and return the order table."""
    for q in start_order_ingest(spark, source_dir, target_dir, quarantine_dir, checkpoint_dir,
                                files_per_batch, available_now=True):
        q.awaitTermination()
    return spark.read.schema(ORDERS.schema).parquet(target_dir)


# --------------------------------------------------------------------------- monthly GMV

def _paid_by_customer(orders: DataFrame, per_order: DataFrame) -> DataFrame:
    """Number and payments of the orders of each customer and month."""
    eligible = (orders.where(is_active() & F.col("order_purchase_timestamp").isNotNull())
                .select("order_id", "customer_id", month_start().cast("date").alias("order_month")))
    return eligible.join(per_order, "order_id").groupBy("order_month", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),  # new orders are unique by id
        dec(F.sum("pay_total"), 30, 2).alias("paid"))


def paid_item_orders(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with at least one payment row and one item line, with their total paid."""
    return (payments_by_order(payments).select("order_id", "pay_total")
            .join(items_by_order(items).select("order_id"), "order_id"))


def start_monthly_gmv(spark: SparkSession, source_dir: str, payments: DataFrame, items: DataFrame,
                      state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep what monthly totals are made of current while orders stream in.

    Each micro-batch joins only its new orders (deduplicated by order id in the state
    store) to the payments and writes their totals per month and customer to a folder
    of its own in ``<state_dir>/paid``; earlier orders are not read again. Replaying a
    batch rewrites the same folder, so restarts give the same result. Payments and
    items are rolled up once, when the stream starts; an order counts with those it has by then.
    """
    use_rocksdb_state(spark)
    base = f"{state_dir.rstrip('/')}/paid"
    stream = order_stream(spark, source_dir, files_per_batch)
    new = stream.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    per_order = store(paid_item_orders(payments, items), "paid_orders")
    # An empty part to read as long as no order has arrived.
    spark.createDataFrame([], PAID_SCHEMA).write.mode("overwrite").parquet(f"{base}/batch_id=-1")

    def update(batch: DataFrame, batch_id: int) -> None:
        _paid_by_customer(batch, per_order).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    w = new.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def monthly_gmv_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly figures so far: orders, people, GMV and mean GMV per order."""
    paid = spark.read.schema(PAID_SCHEMA).parquet(f"{state_dir.rstrip('/')}/paid")
    months = (paid.groupBy("order_month", "customer_id").agg(F.sum("orders").alias("orders"), F.sum("paid").alias("paid"))
              .groupBy("order_month").agg(F.sum("orders").alias("total_orders"), F.count("customer_id").alias("unique_customers"),
                                          dec(F.sum("paid"), 30, 2).alias("gmv_x")))
    return months.select(
        "order_month", "total_orders", "unique_customers", rounded(F.col("gmv_x"), 2).alias("gmv"),
        mean(F.col("gmv_x"), F.col("total_orders"), 2, scale=2).alias("avg_order_value"),
    ).orderBy("order_month")


def stream_monthly_gmv(spark: SparkSession, source_dir: str, payments: DataFrame, items: DataFrame,
                       state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available now and return the monthly figures."""
    start_monthly_gmv(spark, source_dir, payments, items, state_dir, checkpoint_dir,
                      files_per_batch).awaitTermination()
    return monthly_gmv_result(spark, state_dir)


# --------------------------------------------------------------------------- SQL statements
# What each stream ends with once it has read a whole stored table.

ORDER_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM market_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
"""

STREAMING_MONTHLY_GMV_SQL = f"""
SELECT order_month, total_orders, unique_customers, gmv, avg_order_value FROM ({MONTHLY_GMV_DEDUP_SQL})
"""
