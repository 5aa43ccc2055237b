"""Physical plans of queries whose groups grow with the data: no step may
gather all rows into one task, pair every row with every other, or run
row-at-a-time Python."""

import pytest

from cardrisk.operators import marts, quality, reports, tallies, timelines
from cardrisk.plans import incremental, jobs
from cardrisk.sources.exports import parse_export_lines

BANNED = ["SinglePartition", "CartesianProduct", "BatchEvalPython"]

UNBOUNDED = {
    "daily_state_metrics": marts.daily_state_metrics,
    "customer_risk_profile": marts.customer_risk_profile,
    "customer_velocity_24h": timelines.customer_velocity_24h,
    "customer_first_fraud": timelines.customer_first_fraud,
    "customer_category_mix": reports.customer_category_mix,
    "top_merchants_per_state": reports.top_merchants_per_state,
    "merchant_daily_turnover": reports.merchant_daily_turnover,
    "namesake_customers": quality.namesake_customers,
    "duplicate_transaction_ids": quality.duplicate_transaction_ids,
}


@pytest.mark.parametrize("name", sorted(UNBOUNDED))
def test_no_single_task_steps(spark, data_root, name):
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    plan = UNBOUNDED[name](stg)._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan], plan


def test_staging_scan_reads_only_used_columns(spark, data_root):
    plan = jobs.staged(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ["street", "one_city", "post_code", "population_city", "jobs"]:
        assert unused not in scan.split("]")[0]


@pytest.fixture()
def no_free_broadcasts(spark):
    """Spark sends no table to all tasks on its own, as with large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_staged_rows_are_not_shuffled_to_find_repeated_ids(spark, data_root, no_free_broadcasts):
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    plan = quality.staging_check_violations(stg)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1  # for the checks of single rows; the rest is among the few rows with repeated ids


def test_raw_rows_are_not_shuffled_to_find_repeated_rows(spark, data_root, no_free_broadcasts):
    plan = quality.repeated_raw_rows(jobs.raw(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_export_lines_are_not_shuffled_to_meet_their_header(spark, data_root, no_free_broadcasts):
    plan = parse_export_lines(jobs.export_lines(spark, f"{data_root}/sf0.001")).rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("mart", [marts.daily_state_metrics, marts.customer_risk_profile, marts.fraud_by_state])
def test_marts_do_not_copy_rows_per_distinct_count(spark, data_root, mart):
    plan = mart(jobs.staged(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # Spark's copies carry all measures of the mart


@pytest.mark.parametrize("mart", [marts.daily_state_metrics, marts.customer_risk_profile])
def test_transactions_move_once_to_count_their_values(spark, data_root, mart):
    plan = mart(jobs.staged(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The plan starts with the last step: values are taken apart and counted where their group is.
    assert plan.index("Generate inline") < plan.index("REPARTITION_BY_NUM")


def test_values_are_counted_where_their_tallies_are_stored(spark, data_root):
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    plan = tallies.tally(stg, ["transaction_date", "state"], ["customer_id"])._jdf.queryExecution().executedPlan().toString()
    moved = plan.index("REPARTITION_BY_NUM")
    assert "HashAggregate" not in plan[moved:] and "rangepartitioning" in plan[moved - 400 : moved]


def test_long_keys_are_not_shuffled_to_check_that_they_are_unique(spark, data_root, no_free_broadcasts):
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    plan = quality.run_checks(stg, [quality.unique("transaction_id")])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stored_tallies_are_not_shuffled_to_find_touched_groups(spark, data_root, no_free_broadcasts):
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    plan = incremental._touched_groups(stg, stg, ["transaction_date", "state"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
