"""The lateness model on stored orders, and on orders with parts missing."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from builders import customer, item, make_market, order
from marketlens.plans.delivery_risk import CUTOFF, late_delivery_risk, purchase_features, score_orders


def test_risks_rank_late_orders_first_and_the_model_is_kept(spark, market, tmp_path):
    scores = late_delivery_risk(market, str(tmp_path))
    assert scores.count() == market.orders.where(F.col("order_purchase_timestamp") >= F.lit(CUTOFF)).count()
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality.ranked_right > 0.8 and abs(quality.mean_risk - quality.late_share) < 0.05
    again = score_orders(purchase_features(market), PipelineModel.load(f"{tmp_path}/model"))
    assert again.exceptAll(scores).count() == 0


def test_later_events_change_no_risk(market, tmp_path):
    known = {r.order_id: r.late_risk for r in late_delivery_risk(market, f"{tmp_path}/a").collect()}
    changed = type(market)(**market.tables())
    after = F.col("order_delivered_customer_date") >= F.lit(CUTOFF)
    changed.orders = market.orders.withColumns({
        "order_delivered_customer_date": F.when(~after, F.col("order_delivered_customer_date")),
        "order_status": F.when(after, "shipped").otherwise(F.col("order_status"))})
    assert {r.order_id: r.late_risk for r in late_delivery_risk(changed, f"{tmp_path}/b").collect()} == known


def test_orders_with_missing_parts_are_scored(spark, tmp_path):
    old = [order(f"o{i}", "c1", purchase="2018-01-01 00:00:00", delivered="2018-01-20 00:00:00", estimated=f"2018-01-{10 + i} 00:00:00") for i in range(20)]
    new = [order("n1", "gone", purchase="2018-05-01 00:00:00"), order("n2", "c1", "canceled", purchase="2018-06-01 00:00:00", estimated="2018-06-05 00:00:00")]
    m = make_market(spark, customers=[customer("c1")], orders=old + new, order_items=[item("o1", 1)])
    risks = {r.order_id: r.late_risk for r in late_delivery_risk(m, f"{tmp_path}/a").collect()}
    assert set(risks) == {"n1", "n2"} and all(0 <= r <= 1 for r in risks.values())
    m.orders = m.orders.where(F.col("order_purchase_timestamp") >= F.lit(dt.datetime(2018, 5, 1)))
    assert [r.late_risk for r in late_delivery_risk(m, f"{tmp_path}/b").collect()] == [0.5, 0.5]
