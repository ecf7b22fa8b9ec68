"""The command-line entry point runs jobs and single analyses."""

import tempfile

from compare import SF, assert_matches_sql
from marketlens.__main__ import QUERY_NAMES, main
from marketlens.plans import profiling


def test_query_command_writes_result(spark):
    target = tempfile.mkdtemp(prefix="ml-cli-") + "/out"
    assert main(["query", "payment_analysis", "--data", SF, "--target", target]) == 0
    assert_matches_sql(spark.read.parquet(target), profiling.PAYMENT_ANALYSIS_SQL)


def test_every_analysis_is_a_command():
    assert {"monthly_gmv", "rfm_scores", "orders_full", "check_keys"} <= set(QUERY_NAMES)
