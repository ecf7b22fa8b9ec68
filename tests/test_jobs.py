"""Report exports, extracts, snapshots and view publication."""

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import customer, item, make_market, order, payment, product, review, seller
from compare import ODD, SF, assert_matches_sql
from marketlens.plans import delivery, jobs, marts, revenue
from marketlens.plans.mart_views import MART_VIEWS
from marketlens.sources.tables import ORDER_ITEMS, SPECS_BY_NAME, read_marketplace


def test_export_report_manifest(market):
    target = tempfile.mkdtemp(prefix="ml-report-")
    manifest = {r.dataset: (r.rows, r.status) for r in jobs.export_report(market, target).collect()}
    assert len(manifest) == 9 and manifest["Summary"] == (8, "ok")
    assert all(status == "ok" for _, status in manifest.values())
    spark = market.spark
    assert_matches_sql(spark.read.parquet(f"{target}/1_Monthly_GMV"), revenue.REPORT_MONTHLY_GMV_SQL)
    assert_matches_sql(spark.read.parquet(f"{target}/4_Review_vs_Delay"), delivery.REPORT_REVIEW_VS_DELAY_SQL)
    fields = {r.field for r in spark.read.parquet(f"{target}/_manifest_fields").collect()}
    assert {"project", "dataset", "generated_at"} <= fields


def test_compact_report_has_author_field(market):
    target = tempfile.mkdtemp(prefix="ml-report-")
    manifest = {r.dataset: r.rows for r in jobs.export_report(market, target, compact=True).collect()}
    assert manifest["Summary"] == 6 and "4_Review_vs_Delay" in manifest
    fields = {r.field for r in market.spark.read.parquet(f"{target}/_manifest_fields").collect()}
    assert {"author", "query_count"} <= fields


def test_failing_dataset_is_recorded(market):
    target = tempfile.mkdtemp(prefix="ml-report-")

    def broken():
        return market.orders.select(F.col("no_such_column"))

    results = jobs.run_datasets(market.spark, [("bad", broken), ("good", lambda: revenue.report_monthly_gmv(market))],
                                target)
    assert results[0] == ("bad", None, "failed") and results[1][2] == "ok"


def test_snapshot_partitions_orders_by_year(market):
    target = tempfile.mkdtemp(prefix="ml-snap-")
    rows = {r.mart: r.rows for r in jobs.snapshot_marts(market, target).collect()}
    spark = market.spark
    v1 = spark.read.parquet(f"{target}/orders_full")
    assert rows["orders_full"] == v1.count() == marts.orders_full(market).count()
    years = {r.order_year for r in v1.select("order_year").distinct().collect()}
    assert None in years and 2017 in years


def test_publish_marts_registers_views(market):
    names = [r.view_name for r in jobs.publish_marts(market.spark, SF).collect()]
    assert names == sorted(["v_orders_full", "v_seller_metrics", "v_category_performance", "v_geo_orders"])
    assert [r.view_name for r in jobs.list_marts(market.spark).collect()] == names
    assert_matches_sql(market.spark.sql("SELECT * FROM v_geo_orders"), marts.GEO_ORDERS_SQL)


def test_dashboard_extract_writes_every_dataset(spark):
    m = read_marketplace(spark, SF)
    target = tempfile.mkdtemp(prefix="ml-dash-")
    rows = {r.dataset: r.rows for r in jobs.dashboard_extract(m, target).collect()}
    assert len(rows) == 11 and rows["executive_kpis"] == 1
    from marketlens.plans import dashboards
    assert_matches_sql(spark.read.parquet(f"{target}/seller_quadrants"), dashboards.SELLER_QUADRANTS_SQL)
    assert_matches_sql(spark.read.parquet(f"{target}/delay_score_trend"), dashboards.DELAY_SCORE_TREND_SQL)


def test_run_analyses_and_profile(market):
    status = jobs.run_analyses(market, tempfile.mkdtemp(prefix="ml-run-")).collect()
    assert len(status) == 8 and all(r.status == "ok" for r in status)
    sections = jobs.profile_dataset(market, tempfile.mkdtemp(prefix="ml-prof-")).collect()
    assert len(sections) == 6 and all(r.rows is not None for r in sections)


def test_create_tables_and_run_sql(spark):
    from marketlens.plans import catalog
    from marketlens.sources.tables import TABLE_SPECS
    location = tempfile.mkdtemp(prefix="ml-tables-")
    names = catalog.create_tables(spark, "ml_test_db", location)
    assert len(names) == 9
    for spec in TABLE_SPECS:
        table = spark.table(f"ml_test_db.{spec.source}")
        assert table.count() == 0 and table.schema.names == spec.schema.names
    views = catalog.register_tables(read_marketplace(spark, SF))
    assert "market_orders" in views
    got = catalog.run_sql(spark, "SELECT count(*) AS n FROM market_orders").collect()[0].n
    assert got == spark.read.parquet(f"{SF}/market_orders.parquet").count()


def test_published_marts_follow_their_tables(spark, tmp_path):
    m = make_market(spark, customers=[customer("c1")], orders=[order("o1", "c1")], products=[product("prod-1")],
                    sellers=[seller("sel-1")], order_items=[item("o1", 1)], order_payments=[payment("o1", 1, 10)])
    for name, df in m.tables().items():
        df.write.parquet(f"{tmp_path}/{SPECS_BY_NAME[name].source}.parquet")
    jobs.publish_marts(spark, str(tmp_path))
    more = spark.createDataFrame([item("o1", n) for n in (2, 3, 4)], ORDER_ITEMS.schema)
    for mode, lines in (("append", 4), ("overwrite", 3)):
        more.write.mode(mode).parquet(f"{tmp_path}/order_items.parquet")
        assert spark.table("v_orders_full").first()["item_count"] == lines
        fresh = read_marketplace(spark, str(tmp_path))
        for name in MART_VIEWS:
            assert spark.table(name).collect() == getattr(marts, name.removeprefix("v_"))(fresh).collect()


@pytest.mark.parametrize("folder", [SF, ODD], ids=["tables", "odd"])
def test_published_marts_equal_the_built_ones(spark, folder):
    jobs.publish_marts(spark, folder)
    m = read_marketplace(spark, folder)
    for name in MART_VIEWS:
        view, built = spark.table(name), getattr(marts, name.removeprefix("v_"))(m)
        assert view.dtypes == built.dtypes
        assert view.exceptAll(built).isEmpty() and built.exceptAll(view).isEmpty()


def test_constrained_load_sets_rows_aside_for_their_first_reason(spark, tmp_path):
    m = make_market(
        spark, customers=[customer("c1"), customer("c1"), (None, "p", "1", "x", "SP"), ("c2", None, "1", "x", "SP")],
        orders=[order("o1", "c1"), order("o2", "c2")], products=[product("prod-1")], sellers=[seller("sel-1")],
        order_items=[item("o1", 1), item("o1", 1), item("o2", 1), item("o1", 2, product="gone")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o2", 0), review("r3", "o2", 4)])
    rows = {r.table_name: tuple(r)[1:] for r in jobs.load_with_constraints(m, str(tmp_path)).collect()}
    assert rows["customers"] == (4, 1, 2, 0, 0, 1)
    assert rows["market_orders"] == (2, 1, 0, 0, 1, 0)
    assert rows["order_items"] == (4, 1, 0, 0, 2, 1)
    assert rows["order_reviews"] == (3, 1, 0, 1, 1, 0)
    assert rows["order_payments"] == (0, 0, 0, 0, 0, 0)
    aside = spark.read.parquet(f"{tmp_path}/quarantine/order_items")
    assert sorted(r.reason for r in aside.collect()) == ["duplicate", "orphan", "orphan"]


def test_constrained_load_shuffles_keys_but_no_whole_rows(spark, tmp_path, monkeypatch):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    m = make_market(spark, customers=[customer("c1")])
    empty = {"orders": m.orders, "order_reviews": m.order_reviews}
    given = {"orders": {"order_id": "id", "customer_id": "'c1'", "order_status": "'delivered'"},
             "order_reviews": {"order_id": "id", "review_id": "id", "review_score": "5", "review_comment_message": "repeat(id, 9)"}}
    m = replace(m, **{name: ids.select(*(F.expr(given[name].get(f.name, "null")).cast(f.dataType).alias(f.name) for f in df.schema))
                      for name, df in empty.items()})
    moved = []

    def watched(step):
        def run(df, *args):
            plan = df._jdf.queryExecution().executedPlan().toString()
            moved.append("Exchange hashpartitioning" in plan and "review_comment_message" in plan)
            return step(df, *args)
        return run

    for step in ("store", "write_table"):
        monkeypatch.setattr(jobs, step, watched(getattr(jobs, step)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    try:
        rows = {r.table_name: r.rows_accepted for r in jobs.load_with_constraints(m, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows["order_reviews"] == 20_000
    assert moved and not any(moved)
