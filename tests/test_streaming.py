"""Streaming jobs over small arrival files written by the test: late rows,
repeated rows, incomplete rows, bad dates and a restart from the checkpoint.

All rows are made up for the tests.
"""

import os
import tempfile

import pytest

from builders import customer, item, make_market, order, payment, review
from compare import ODD, SF, assert_matches_sql
from marketlens import queries as q
from marketlens.plans import revenue
from marketlens.sources.tables import ORDER_REVIEWS, ORDERS
from marketlens.streaming.orders import (
    ORDER_STREAM_INGEST_SQL, STREAMING_MONTHLY_GMV_SQL, ingest_orders, stream_monthly_gmv)
from marketlens.streaming.reviews import STREAMING_REVIEW_SCORES_SQL, stream_review_scores


def _arrive(spark, folder, rows, schema, index):
    """Write one arrival file with an increasing modification time."""
    staging = tempfile.mkdtemp(prefix="ml-stage-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"arrival-{index:03d}.parquet")
    with open(os.path.join(staging, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def test_order_ingest_dedups_quarantines_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="ml-stream-")
    src = os.path.join(base, "in")
    a = order("o1", "c1", purchase="2018-03-01 10:00:00")
    b = order("o2", "c2", purchase="2018-01-01 10:00:00")          # late: older than o1
    bad = order("o3", None, purchase="2018-02-01 10:00:00")        # no customer: quarantined
    _arrive(spark, src, [a, bad], ORDERS.schema, 0)
    args = (f"{base}/orders", f"{base}/quarantine", f"{base}/ckpt")
    first = ingest_orders(spark, src, *args, files_per_batch=1)
    assert {r.order_id for r in first.collect()} == {"o1"}
    _arrive(spark, src, [b, a], ORDERS.schema, 1)                  # o1 again after a restart
    final = ingest_orders(spark, src, *args, files_per_batch=1)
    assert sorted(r.order_id for r in final.collect()) == ["o1", "o2"]
    assert [r.order_id for r in spark.read.parquet(f"{base}/quarantine").collect()] == ["o3"]


def test_streaming_gmv_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="ml-stream-")
    src = os.path.join(base, "in")
    orders = [order("o1", "c1", purchase="2018-03-01 10:00:00"), order("o2", "c2", purchase="2018-01-05 10:00:00"),
              order("o3", "c3", purchase="2018-03-09 10:00:00", status="canceled"),
              order("o4", "c1", purchase="2018-03-20 10:00:00")]
    pays = [payment("o1", 1, 50), payment("o1", 2, 25), payment("o2", 1, 10), payment("o3", 1, 7),
            payment("o4", 1, 5)]
    items = [item("o1", 1), item("o1", 2), item("o2", 1), item("o3", 1), item("o4", 1)]
    m = make_market(spark, customers=[customer("c1"), customer("c2"), customer("c3")], orders=orders,
                    order_payments=pays, order_items=items)
    _arrive(spark, src, [orders[0], orders[2]], ORDERS.schema, 0)
    _arrive(spark, src, [orders[1], orders[0]], ORDERS.schema, 1)
    state, ckpt = f"{base}/state", f"{base}/ckpt"
    stream_monthly_gmv(spark, src, m.order_payments, m.order_items, state, ckpt, files_per_batch=1)
    _arrive(spark, src, [orders[3]], ORDERS.schema, 2)
    got = stream_monthly_gmv(spark, src, m.order_payments, m.order_items, state, ckpt, files_per_batch=1)
    want = revenue.monthly_gmv_dedup(m).select("order_month", "total_orders", "unique_customers", "gmv",
                                               "avg_order_value")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_review_scores_parse_dates_and_count_repeats_once(spark):
    base = tempfile.mkdtemp(prefix="ml-stream-")
    src = os.path.join(base, "in")
    good = review("r1", "o1", 5)
    other = ("r2", "o2", 1, None, None, "2018-02-01T08:00:00", None)
    bad = ("r3", "o3", 4, None, None, "01/02/2018", None)
    _arrive(spark, src, [good, bad], ORDER_REVIEWS.schema, 0)
    _arrive(spark, src, [good, other], ORDER_REVIEWS.schema, 1)
    rows = stream_review_scores(spark, src, f"{base}/daily", f"{base}/quarantine", f"{base}/ckpt",
                                files_per_batch=1).collect()
    assert [(str(r.review_day), r.reviews, r.avg_score, r.one_star, r.five_star) for r in rows] == [
        ("2018-02-01", 2, 3.0, 1, 1)]
    assert [r.review_id for r in spark.read.parquet(f"{base}/quarantine").collect()] == ["r3"]


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (q.order_stream_ingest, ORDER_STREAM_INGEST_SQL),
    (q.streaming_monthly_gmv, STREAMING_MONTHLY_GMV_SQL),
    (q.streaming_review_scores, STREAMING_REVIEW_SCORES_SQL),
], ids=["orders", "gmv", "reviews"])
def test_streaming_a_stored_table(spark, folder, fn, sql):
    assert_matches_sql(fn(spark, folder), sql, folder)


def test_streams_without_valid_rows_end_empty(spark):
    base = tempfile.mkdtemp(prefix="ml-stream-")
    m = make_market(spark)
    _arrive(spark, f"{base}/o", [order(None, "c1")], ORDERS.schema, 0)
    _arrive(spark, f"{base}/r", [("r1", "o1", 4, None, None, "soon", None)], ORDER_REVIEWS.schema, 0)
    assert ingest_orders(spark, f"{base}/o", f"{base}/1", f"{base}/2", f"{base}/3").count() == 0
    assert stream_monthly_gmv(spark, f"{base}/o", m.order_payments, m.order_items, f"{base}/4", f"{base}/5").count() == 0
    assert stream_review_scores(spark, f"{base}/r", f"{base}/6", f"{base}/7", f"{base}/8").count() == 0
