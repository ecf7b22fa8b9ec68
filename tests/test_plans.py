"""Physical plans: built-in expressions only, pushed-down filters, no single-task
window over people or sellers, no raw geolocation join."""

import re

import pytest

from marketlens import queries as q

ANALYSES = [q.monthly_gmv, q.category_revenue, q.delivery_by_state, q.review_vs_delay, q.freight_by_state,
            q.orders_full, q.geo_orders, q.geo_orders_centroid, q.delay_heatmap, q.check_references,
            q.customer_retention, q.top_states, q.seller_quadrants, q.rfm_scores, q.seller_ranking,
            q.delay_score_trend, q.state_concentration]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", ANALYSES, ids=[f.__name__ for f in ANALYSES])
def test_no_python_in_plan(spark, fn):
    from compare import SF
    plan = plan_of(fn(spark, SF))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_filters_reach_the_scan(spark):
    from compare import SF
    plan = plan_of(q.monthly_gmv(spark, SF))
    assert re.search(r"PushedFilters: \[[^\]]*order_status", plan)
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(10,2)>" in plan


def _window_lines(plan: str) -> list[str]:
    return [ln for ln in plan.split("\n") if ln.lstrip(" :+-").startswith("Window ")]


@pytest.mark.parametrize("fn", [q.rfm_scores, q.seller_metrics, q.seller_concentration],
                         ids=["rfm_scores", "seller_metrics", "seller_concentration"])
def test_no_single_task_window_over_entities(spark, fn):
    from compare import SF
    lines = _window_lines(plan_of(fn(spark, SF)))
    numbering = [line for line in lines if "_key#" in line]
    assert numbering
    for line in numbering:  # rows are numbered only within cells of equal value and key start
        assert re.search(r"\[_tile#\d+, _value#\d+, _start#\d+\], \[_key#", line), line
    for line in lines:
        assert "customer_unique_id" not in line and "seller_id" not in line, line


def _ancestors(lines: list[str], index: int) -> list[str]:
    def depth(ln):
        return len(ln) - len(ln.lstrip(" :+-"))
    out, current = [], depth(lines[index])
    for ln in reversed(lines[:index]):
        if depth(ln) < current:
            out.append(ln.lstrip(" :+-"))
            current = depth(ln)
    return out


def test_geo_mart_joins_zip_rollups_not_points(spark):
    from compare import SF
    logical = q.geo_orders(spark, SF)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    geo = [i for i, ln in enumerate(logical) if "Relation" in ln and "geolocation_lat" in ln]
    assert geo
    for i in geo:
        chain = _ancestors(logical, i)
        first_join = next(k for k, ln in enumerate(chain) if ln.startswith("Join"))
        assert any(ln.startswith("Aggregate") for ln in chain[:first_join])


@pytest.mark.parametrize("fn,keys", [(q.category_revenue, "order_id#\\d+, product_id#\\d+, seller_id#\\d+"),
                                     (q.report_seller_performance, "order_id#\\d+, seller_id#\\d+")],
                         ids=["category_lines", "seller_lines"])
def test_line_rollups_reuse_the_order_partitioning(spark, fn, keys):
    from compare import SF
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for large tables
    try:
        lines = plan_of(fn(spark, SF)).split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    partial = [i for i, ln in enumerate(lines)
               if re.search(r"HashAggregate\(keys=\[" + keys, ln) and "partial_count" in ln]
    assert partial
    below = lines[partial[0] + 1].lstrip(" :+-")
    assert below.startswith(("SortMergeJoin", "Project", "ShuffledHashJoin")), below
