"""Retention by cohort, causes of lateness, freight by distance and complaint words, computed by hand.

All rows, review messages included, are made up for the tests.
"""

import math

import pytest

from builders import customer, d, item, make_market, order, review, seller, ts
from compare import ODD, SF
from marketlens import queries as q
from marketlens.plans import customers, delivery, reviews


def test_cohorts_count_people_once_a_month(spark):
    m = make_market(
        spark, customers=[customer(f"c{i}", person) for i, person in enumerate("aaaabb")],
        orders=[order("o0", "c0", purchase="2017-12-31 23:00:00"), order("o1", "c1", purchase="2018-02-01 00:00:00"),
                order("o2", "c2", purchase="2018-02-20 00:00:00"), order("o3", "c3", "canceled", "2017-01-01 00:00:00"),
                order("o4", "c4", purchase="2017-12-05 00:00:00"), order("o5", "c5", purchase=None)])
    rows = customers.cohort_retention(m).collect()
    assert [(str(r[0]), *r[1:]) for r in rows] == [("2017-12-01", 0, 2, 2, 100.0), ("2017-12-01", 2, 2, 1, 50.0)]


def test_lateness_is_the_sellers_only_after_a_late_handover(spark):
    def sent(oid, carrier, delivered):
        return order(oid, "c1", carrier=carrier, delivered=delivered, estimated="2018-01-20 00:00:00")

    def line(oid, limit, n=1):
        return (oid, n, "p", "s", ts(limit) if limit else None, d(1), d(1))

    m = make_market(spark, orders=[
        sent("o1", "2018-01-13 00:00:00", "2018-01-21 00:00:00"), sent("o2", "2018-01-12 00:00:00", "2018-01-21 00:00:00"),
        sent("o3", "2018-01-13 00:00:00", "2018-01-20 00:00:00"), sent("o4", "2018-01-13 00:00:00", "2018-01-21 00:00:00")],
        order_items=[line("o1", "2018-01-12 00:00:00"), line("o1", "2018-01-30 00:00:00", 2), line("o2", "2018-01-12 00:00:00"),
                     line("o3", "2018-01-12 00:00:00"), line("o4", None)])
    assert [tuple(r) for r in delivery.late_delivery_causes(m).collect()] == [("s", 3, 2, 2, 1, 1, 50.0)]


def test_distance_bands_and_unknown_points(spark):
    degree = 6371 * math.pi / 180  # along the equator, about 111 km
    m = make_market(
        spark, customers=[customer("c1", zip_="2"), customer("c2", zip_="9")], sellers=[seller("s")],
        orders=[order("o1", "c1", delivered="2018-01-12 10:00:00"), order("o2", "c2")],
        order_items=[item("o1", 1, seller="s", price=10, freight=2), item("o1", 2, seller="s", price=0, freight=4),
                     item("o2", 1, seller="s", price=5, freight=5)],
        geolocation=[("01000", d(0), d(0), "x", "SP"), ("2", d(0), d(1), "x", "SP"), ("2", d(0), d(3), "x", "SP")])
    rows = [tuple(r) for r in delivery.freight_by_distance(m).collect()]
    assert rows == [(None, 1, 5.0, 100.0, None), (int(2 * degree // 100 * 100), 2, 3.0, 20.0, 2.0)]


def test_words_keep_accents_and_count_once_a_review(spark):
    def said(rid, score, text):
        return (*review(rid, "o1", score)[:4], text, None, None)

    m = make_market(spark, order_reviews=[
        said("r1", 1, "NÃO chegou, não!"), said("r1", 1, "NÃO chegou, não!"), said("r2", 5, "chegou\r\nbem2bem"),
        said("r3", 5, "10"), said("r4", 1, None), said("r5", 5, "nao")])
    rows = {r.word: tuple(r)[1:] for r in reviews.complaint_words(m).collect()}
    assert rows == {"não": (1, 1, 4.0), "chegou": (2, 1, 2.0), "bem": (1, 0, 0.0), "nao": (1, 0, 0.0)}
    assert reviews.complaint_words(make_market(spark)).collect() == []


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
def test_stored_tables(spark, folder):
    for fn in (q.cohort_retention, q.late_delivery_causes, q.freight_by_distance, q.complaint_words):
        assert fn(spark, folder).count() > 0
