"""Review differences at very large counts, absent tables, and SQL text over marts."""

import os

from marketlens import queries
from marketlens.plans import delivery
from marketlens.sources.tables import read_present_tables

from compare import SF


def test_review_difference_at_large_counts(spark, monkeypatch):
    # Totals made up for the test: far more reviews than a test can store.
    totals = spark.createDataFrame(
        [("late", 2 * 10**11, 4 * 10**11, 2 * 10**11, 0, 0), ("on time", 10**11, 5 * 10**11, 10**11, 0, 10**11)],
        "delivery_bucket string, n long, s long, sn long, ones long, fives long")
    monkeypatch.setattr(delivery, "_bucket_totals", lambda *a, **k: totals)
    got = {r.delivery_bucket: r.score_vs_overall_avg for r in delivery.review_vs_delay(None).collect()}
    assert got == {"late": -1.0, "on time": 2.0}


def test_absent_table_has_no_count(spark, tmp_path):
    os.symlink(os.path.join(SF, "customers.parquet"), tmp_path / "customers.parquet")
    counts = {r.table_name: r.actual for r in queries.validate_row_counts(spark, str(tmp_path)).collect()}
    assert counts.pop("customers") > 0
    assert set(counts.values()) == {None}
    assert read_present_tables(spark, str(tmp_path))["geolocation"] is None


def test_sql_text_reads_a_mart(spark):
    got = queries.run_sql(spark, SF, "SELECT count(*) AS n FROM v_seller_metrics WHERE revenue_quartile = 1").first().n
    assert 0 < got == queries.seller_metrics(spark, SF).where("revenue_quartile = 1").count()
