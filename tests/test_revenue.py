"""Revenue analyses against their plain-SQL statements, on clean and odd tables."""

import pytest

from compare import ODD, SF, assert_matches_sql
from marketlens.plans import revenue
from marketlens.sources.tables import read_marketplace

CASES = [
    (revenue.monthly_gmv, revenue.MONTHLY_GMV_SQL),
    (revenue.monthly_gmv_dedup, revenue.MONTHLY_GMV_DEDUP_SQL),
    (revenue.report_monthly_gmv, revenue.REPORT_MONTHLY_GMV_SQL),
    (revenue.category_revenue, revenue.CATEGORY_REVENUE_SQL),
    (revenue.category_revenue_dedup, revenue.CATEGORY_REVENUE_DEDUP_SQL),
    (revenue.report_category_revenue, revenue.REPORT_CATEGORY_REVENUE_SQL),
    (revenue.freight_by_state, revenue.FREIGHT_BY_STATE_SQL),
    (revenue.report_freight_by_state, revenue.REPORT_FREIGHT_BY_STATE_SQL),
]


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, op, sql):
    assert_matches_sql(op(read_marketplace(spark, folder)), sql, folder)
