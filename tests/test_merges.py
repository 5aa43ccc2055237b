"""Merges of several loads into marts: what they read, stops part way, and compaction."""

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import marts
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans import incremental, jobs, loads
from cardrisk.sources.tables import committed_runs, raw_table
from compare import diff_frames

MARTS = [(incremental.DAILY_STATE, marts.daily_state_metrics), (incremental.CUSTOMERS, marts.customer_risk_profile)]


def _files(lines, n):
    """The export lines dealt out to ``n`` files, each with the header."""
    return [lines.filter((F.col("line_number") == 1) | (F.col("line_number") % n == i)).withColumn("file_name", F.lit(f"{i}.csv")) for i in range(n)]


def _rebuilt(spark, data_dir, root, build):
    return build(stage_transactions(raw_table(spark, [f"{data_dir}/card_transactions.parquet"], root, loads.RAW_TABLE))).toPandas()


@pytest.mark.parametrize("mart,build", MARTS)
def test_later_merges_need_no_raw_table(spark, data_root, scratch, mart, build):
    d = f"{data_root}/odd"
    raw = jobs.raw(spark, d)
    for i, lines in enumerate(_files(jobs.export_lines(spark, d), 3)):
        # The first merge builds the mart; later ones are given no old rows.
        merged = incremental.merge_into_mart(spark, raw if i == 0 else raw.limit(0), lines, scratch, mart, compact_after=2)
    assert not diff_frames(merged.toPandas(), _rebuilt(spark, d, scratch, build))
    assert len(committed_runs(spark, f"{scratch}/{mart.name}")) == 2


@pytest.mark.parametrize("stopped_at", ["customer_risk_profile_tallies_patches", "customer_risk_profile_patches"])
def test_a_stopped_merge_goes_on(spark, data_root, scratch, monkeypatch, stopped_at):
    d = f"{data_root}/odd"
    raw, (first, rest) = jobs.raw(spark, d), _files(jobs.export_lines(spark, d), 2)
    append = incremental.append_batch

    def stop(df, root, name, *args, **kwargs):
        if name == stopped_at:
            raise RuntimeError("stopped")
        return append(df, root, name, *args, **kwargs)

    monkeypatch.setattr(incremental, "append_batch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.merge_customer_profiles(spark, raw, first, scratch)
    monkeypatch.undo()
    # The next merge, though of other files, folds in what the stopped one had loaded.
    merged = incremental.merge_customer_profiles(spark, raw, rest, scratch)
    assert not diff_frames(merged.toPandas(), _rebuilt(spark, d, scratch, marts.customer_risk_profile))


def test_large_and_small_groups_count_alike(spark):
    # A customer with half of all rows beside many with two; every second row repeats a merchant.
    rows = [("big" if i < 400 else f"c{i // 2}", f"m{i // 2}", "food", float(i), int(i % 4 == 0)) for i in range(800)]
    stg = stage_transactions(spark.createDataFrame(rows, "name_1 string, merch string, cat_id string, amount double, target int").selectExpr(
        "*", "'2025-01-01 10:00' AS transaction_time", "'x' AS name_2", "'F' AS gender", "'NY' AS us_state",
        "1D AS lat", "1D AS lon", "1D AS merchant_lat", "1D AS merchant_lon"))
    got = {r.customer_full_name: r for r in marts.customer_risk_profile(stg).collect()}
    assert len(got) == 201
    big, small = got["big x"], got["c300 x"]
    assert (big.unique_merchants, big.fraud_merchants, big.unique_categories, big.median_check) == (200, 100, 1, 199.5)
    assert (small.unique_merchants, small.fraud_merchants, small.unique_categories, small.median_check) == (1, 1, 1, 600.5)
