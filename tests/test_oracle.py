"""Every query with a DuckDB statement matches it, on the dirty copy of the
tables (NULLs, repeated rows and keys) and on the smallest clean scale."""

import pytest

from cardrisk.oracle import ORACLE_SQL
from cardrisk.plans import jobs
from compare import diff_frames, duckdb_result

CORE = [
    "staging_transactions", "daily_state_metrics", "fraud_by_category", "fraud_by_state",
    "customer_risk_profile", "hourly_fraud_pattern", "merchant_analytics",
]


def _check(spark, data_dir, name):
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    want = duckdb_result(data_dir, ORACLE_SQL[name])
    problems = diff_frames(got, want)
    assert not problems, "\n".join(problems[:10])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


@pytest.mark.parametrize("name", CORE)
def test_core_matches_sql_small_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


def test_results_do_not_depend_on_session_zone(spark, data_root):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        _check(spark, f"{data_root}/odd", "staging_transactions")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
