"""Daily review figures maintained while reviews stream in.

Review dates arrive as raw text; rows whose creation date does not parse go to a
quarantine sink. Identical rows count once (deduplicated in the state store; no
watermark, because late rows must still count). Per-day counts are a streaming
aggregation in update mode; each micro-batch overwrites only the day partitions
it changed, so a replayed batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.exact import count_where, mean
from ..functions.orders import parse_raw_timestamp
from ..sources.tables import ORDER_REVIEWS
from .orders import use_rocksdb_state


DAYS_SCHEMA = "reviews long, score_sum long, score_n long, one_star long, five_star long, review_day date"


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_REVIEWS.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_review_scores(spark: SparkSession, source_dir: str, result_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the daily aggregation and the quarantine of unparseable dates."""
    use_rocksdb_state(spark)
    ck = checkpoint_dir.rstrip("/")
    stream = review_stream(spark, source_dir, files_per_batch)
    created = parse_raw_timestamp(F.col("review_creation_date"))
    parsed = stream.withColumn("_created", created)
    good = parsed.where(F.col("_created").isNotNull())
    bad = parsed.where(F.col("_created").isNull()).drop("_created")
    score = F.col("review_score")
    daily = (good.dropDuplicates(ORDER_REVIEWS.schema.names)
             .groupBy(F.to_date("_created").alias("review_day"))
             .agg(F.count(F.lit(1)).alias("reviews"), F.sum(score.cast("long")).alias("score_sum"),
                  F.count(score).alias("score_n"), count_where(score == 1).alias("one_star"),
                  count_where(score == 5).alias("five_star")))

    def write_days(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("review_day").parquet(result_dir))

    # An empty result to read as long as no valid review has arrived.
    spark.createDataFrame([], DAYS_SCHEMA).write.mode("append").partitionBy("review_day").parquet(result_dir)
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    agg_q = (daily.writeStream.outputMode("update").foreachBatch(write_days)
             .option("checkpointLocation", f"{ck}/daily").trigger(**trig).start())
    bad_q = (bad.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{ck}/quarantine").trigger(**trig).start(quarantine_dir))
    return [agg_q, bad_q]


def daily_review_result(spark: SparkSession, result_dir: str) -> DataFrame:
    r = spark.read.schema(DAYS_SCHEMA).parquet(result_dir)
    return r.select(
        F.col("review_day").cast("date"), F.col("reviews").cast("long"),
        mean(F.col("score_sum"), F.col("score_n"), 3).alias("avg_score"),
        F.col("one_star").cast("long"), F.col("five_star").cast("long"),
    ).orderBy("review_day")


def stream_review_scores(spark: SparkSession, source_dir: str, result_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available now and return the daily figures."""
    for q in start_review_scores(spark, source_dir, result_dir, quarantine_dir, checkpoint_dir,
                                 files_per_batch):
        q.awaitTermination()
    return daily_review_result(spark, result_dir)


# What the stream ends with once it has read the whole stored table.
STREAMING_REVIEW_SCORES_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_reviews),
p AS (SELECT *, CASE WHEN regexp_full_match(review_creation_date, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
                     THEN try_strptime(replace(review_creation_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created
      FROM r)
SELECT CAST(created AS DATE) AS review_day, count(*) AS reviews,
       CASE WHEN count(review_score) = 0 THEN NULL ELSE
            CAST(sign(sum(review_score)) * ((2 * abs(CAST(sum(review_score) AS HUGEINT)) * 1000 + count(review_score))
                 // (2 * count(review_score))) AS DOUBLE) / 1000 END AS avg_score,
       count(*) FILTER (WHERE review_score = 1) AS one_star, count(*) FILTER (WHERE review_score = 5) AS five_star
FROM p WHERE created IS NOT NULL GROUP BY 1 ORDER BY 1
"""
