"""Which new orders will arrive late: learnt from settled deliveries, scored at purchase.

The model sees what an order shows when it is placed: the promised delivery time, the customer's
state, and the freight and number of lines. It is a logistic regression, so training is a few
distributed passes and a saved model scores new orders without them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.orders import delay_micros, is_dated, is_delivered, promised_micros
from ..session import store
from ..sources.files import write_table
from ..sources.tables import Marketplace

CUTOFF = dt.datetime(2018, 5, 1)
#: Orders promised for so long before the cutoff have nearly all arrived by then, late ones too.
SETTLED_DAYS = 30
#: The risk without any settled delivery to learn from.
UNKNOWN_RISK = 0.5
DAY_MICROS = 86_400_000_000

FEATURES = ("promised_days", "promised_log", "no_promise", "freight_log", "lines")


def purchase_features(m: Marketplace) -> DataFrame:
    """Every order with what it shows at purchase; missing parts become 0 or an unknown state."""
    lines = m.order_items.groupBy("order_id").agg(F.sum("freight_value").alias("freight"), F.count("*").alias("n"))
    states = m.customers.select("customer_id", F.upper(F.trim("customer_state")).alias("state"))
    days = F.greatest(promised_micros() / DAY_MICROS, F.lit(0.0))
    return (m.orders.join(lines, "order_id", "left").join(states, "customer_id", "left")
            .select(*(F.col(c) for c in m.orders.columns), F.coalesce("state", F.lit("unknown")).alias("state"),
                    F.coalesce(days, F.lit(0.0)).alias("promised_days"),
                    F.coalesce(F.log1p(days), F.lit(0.0)).alias("promised_log"),
                    days.isNull().cast("double").alias("no_promise"),
                    F.coalesce(F.log1p(F.col("freight").cast("double")), F.lit(0.0)).alias("freight_log"),
                    F.coalesce(F.col("n").cast("double"), F.lit(0.0)).alias("lines")))


def train_risk_model(orders: DataFrame, cutoff: dt.datetime = CUTOFF) -> PipelineModel | None:
    """Fit the model on deliveries known by ``cutoff``; None if there are none."""
    settled = orders.where(
        is_delivered() & (F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
        & (F.col("order_delivered_customer_date") < F.lit(cutoff).cast("timestamp_ntz"))
        & (F.col("order_estimated_delivery_date") < F.lit(cutoff - dt.timedelta(days=SETTLED_DAYS)).cast("timestamp_ntz"))
    ).withColumn("late", (delay_micros() > 0).cast("double"))
    if settled.isEmpty():
        return None
    return Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_number", outputCol="state_flags"),
        VectorAssembler(inputCols=[*FEATURES, "state_flags"], outputCol="features"),
        LogisticRegression(labelCol="late", regParam=1e-4, family="binomial"),
    ]).fit(settled)


def score_orders(orders: DataFrame, model: PipelineModel | None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``order_id, late_risk`` of every order purchased from ``cutoff`` on."""
    new = orders.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    if model is None:
        return new.select("order_id", F.lit(UNKNOWN_RISK).alias("late_risk"))
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("late_risk"))


def risk_quality(m: Marketplace, scores: DataFrame) -> DataFrame:
    """How well scores tell late orders from punctual ones, over the scored orders that have arrived.

    ``orders, late_share, mean_risk, ranked_right``: the last is the share of pairs of a late and a
    punctual order in which the late one has the higher risk, ties counting half.
    """
    known = store(m.orders.where(is_delivered() & is_dated()).join(scores, "order_id")
                  .select("late_risk", (delay_micros() > 0).cast("double").alias("late")), "risk_quality")
    both = known.select("late").distinct().count() == 2
    ranked = BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="late", numBins=0).evaluate(known) if both else None
    return known.agg(F.count("*").alias("orders"), F.avg("late").alias("late_share"), F.avg("late_risk").alias("mean_risk"),
                     F.lit(ranked).cast("double").alias("ranked_right"))


def late_delivery_risk(m: Marketplace, target: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Train, save and apply the model; returns the scores.

    ``<target>/model`` holds the model for ``PipelineModel.load``, ``<target>/scores`` the risks and
    ``<target>/quality`` how good they were.
    """
    orders = store(purchase_features(m), "purchase_features")
    model = train_risk_model(orders, cutoff)
    if model is not None:
        model.write().overwrite().save(f"{target}/model")
    write_table(score_orders(orders, model, cutoff), f"{target}/scores")
    scores = m.spark.read.parquet(f"{target}/scores")
    write_table(risk_quality(m, scores), f"{target}/quality")
    return scores
