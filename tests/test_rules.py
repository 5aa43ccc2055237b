"""Rules of staging and the marts on small rows built here (all values are
made up for the tests)."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from cardrisk.functions import round_half_even
from cardrisk.operators import marts, quality, reports
from cardrisk.operators.staging import stage_transactions
from cardrisk.schema import RAW_SCHEMA, STAGING_COLUMNS

USED = ["transaction_time", "merch", "cat_id", "amount", "name_1", "name_2", "gender", "us_state",
        "lat", "lon", "merchant_lat", "merchant_lon", "target"]

BASE = [
    ("2019-01-01 10:00:00", "fraud_Test1", "test", 5.0, "John", "Doe", "M", "CA", 34.0, -118.0, 34.1, -118.1, 0),
    ("2019-01-01 11:00:00", "fraud_Test2", "test", 25.0, "Jane", "Smith", "F", "NY", 40.7, -74.0, 40.8, -74.1, 0),
    ("2019-01-01 12:00:00", "fraud_Test3", "test", 75.0, "Bob", "Johnson", "M", "TX", 29.7, -95.3, 29.8, -95.4, 1),
    ("2019-01-01 13:00:00", "fraud_Test4", "test", 250.0, "Alice", "Brown", "F", "FL", 25.7, -80.1, 25.8, -80.2, 0),
    ("2019-01-01 14:00:00", "fraud_Test5", "test", 750.0, "Charlie", "Wilson", "M", "WA", 47.6, -122.3, 47.7, -122.4, 1),
    ("2019-01-01 15:00:00", "fraud_Test6", "test", 1500.0, "Diana", "Lee", "F", "OR", 45.5, -122.6, 45.6, -122.7, 0),
]


def raw_rows(spark, rows, cols=USED):
    schema = ", ".join(f"{c} {RAW_SCHEMA[c].dataType.simpleString()}" for c in cols)
    return spark.createDataFrame(rows, schema)


def one(spark, **overrides):
    row = dict(zip(USED, BASE[0]))
    row.update(overrides)
    return raw_rows(spark, [tuple(row[c] for c in USED)])


def test_amount_bands_from_six_rows(spark):
    stg = stage_transactions(raw_rows(spark, BASE))
    got = [r.amount_bucket for r in stg.orderBy("amount").collect()]
    assert got == ["micro", "small", "medium", "large", "xlarge", "xxlarge"]


def test_fraud_and_large_flags(spark):
    rows = [BASE[0][:3] + (a,) + BASE[0][4:12] + (t,) for a, t in [(499.99, 0), (500.0, 0), (1000.0, 1)]]
    stg = stage_transactions(raw_rows(spark, rows)).orderBy("amount").collect()
    assert [r.is_large_transaction for r in stg] == [0, 1, 1]
    assert [r.is_fraud for r in stg] == [0, 0, 1]


def test_amount_band_edges(spark):
    amounts = [-1.0, 9.99, 10.0, 50.0, 100.0, 500.0, 1000.0, None]
    rows = [BASE[0][:3] + (a,) + BASE[0][4:] for a in amounts]
    stg = stage_transactions(raw_rows(spark, rows)).collect()
    got = {r.amount: r.amount_bucket for r in stg}
    assert got == {-1.0: "micro", 9.99: "micro", 10.0: "small", 50.0: "medium", 100.0: "large",
                   500.0: "xlarge", 1000.0: "xxlarge", None: None}


def test_distances(spark):
    rows = [
        BASE[0][:8] + (34.0, -118.0, 34.1, -118.1, 0),
        BASE[1][:8] + (0.0, 179.5, 0.0, -179.5, 0),
        BASE[2][:8] + (0.0, 0.0, 0.0, 180.0, 0),
        BASE[3][:8] + (None, 0.0, 0.0, 180.0, 0),
    ]
    d = {r.merchant_name: r.distance_km for r in stage_transactions(raw_rows(spark, rows)).collect()}
    assert round(d["fraud_Test1"], 6) == 14.440336
    assert round(d["fraud_Test2"], 6) == 111.194927
    assert round(d["fraud_Test3"], 6) == 20015.086796
    assert d["fraud_Test4"] is None


def test_surrogate_keys(spark):
    r = stage_transactions(one(spark)).first()
    assert r.customer_id == hashlib.md5(b"John-Doe").hexdigest()
    assert r.transaction_id == hashlib.md5(b"2019-01-01 10:00:00-fraud_Test1-5-John-Doe").hexdigest()
    nulls = stage_transactions(one(spark, name_2=None, transaction_time="bad")).first()
    marker = "_dbt_utils_surrogate_key_null_"
    assert nulls.customer_id == hashlib.md5(f"John-{marker}".encode()).hexdigest()
    assert nulls.customer_full_name is None and nulls.transaction_time is None and nulls.transaction_hour is None


def test_prefix_is_stripped_once(spark):
    rows = [BASE[0][:1] + (m,) + BASE[0][2:] for m in ["fraud_fraud_x", "x_fraud_y", "fraud_x"]]
    got = {r.merchant_name: r.merchant_clean_name for r in stage_transactions(raw_rows(spark, rows)).collect()}
    assert got == {"fraud_fraud_x": "fraud_x", "x_fraud_y": "x_fraud_y", "fraud_x": "x"}


def test_time_formats(spark):
    texts = ["2025-03-04 10:15", "2025-03-04 10:15:30", "2025/03/04 10:15", "2025-13-01 10:00", "2025-06-31 08:30",
             " 2025-03-04 10:15", "", "NaT", "2025-03-04 10:15:60", "2025-03-04 24:00", "2025-03-04 10:15\n"]
    rows = [(t,) + BASE[0][1:] for t in texts]
    got = {r.transaction_time: r for r in raw_rows(spark, rows).select("transaction_time").collect()}
    stg = stage_transactions(raw_rows(spark, rows)).select("transaction_time", "merchant_name").collect()
    parsed = sorted(str(r.transaction_time) for r in stg if r.transaction_time is not None)
    assert parsed == ["2025-03-04 10:15:00", "2025-03-04 10:15:30"]
    bad = {r.transaction_time: r.row_count for r in quality.unparseable_transaction_times(raw_rows(spark, rows)).collect()}
    assert set(bad) == set(texts[2:]) and len(got) == len(texts)


def test_daylight_saving_gap_keeps_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = stage_transactions(one(spark, transaction_time="2019-03-10 02:30")).first()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = stage_transactions(one(spark, transaction_time="2019-03-10 02:30")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ny.transaction_hour == 2 and ny.day_of_week == 7
    assert ny.transaction_id == utc.transaction_id


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.55, 1.01]


def test_category_mart_on_six_rows(spark):
    m = marts.fraud_by_category(stage_transactions(raw_rows(spark, BASE))).first()
    assert (m.total_transactions, m.fraud_transactions, m.fraud_rate, m.fraud_share) == (6, 2, 33.3333, 100.0)
    assert (m.total_amount, m.fraud_amount, m.legit_amount) == (2605.0, 825.0, 1780.0)
    assert (m.avg_amount, m.avg_fraud_amount, m.avg_legit_amount) == (434.17, 412.5, 445.0)
    assert (m.median_amount, m.median_fraud_amount, m.avg_amount_diff, m.fraud_rate_rank) == (162.5, 412.5, -32.5, 1)


def test_rounded_means_are_subtracted(spark):
    rows = [BASE[i][:3] + (a,) + BASE[i][4:12] + (t,) for i, (a, t) in
            enumerate([(1.0, 1), (1.0, 1), (1.02, 1), (1.0, 0), (1.0, 0), (1.01, 0)])]
    m = marts.fraud_by_category(stage_transactions(raw_rows(spark, rows))).first()
    assert m.avg_amount_diff == 0.01


def test_percentiles_interpolate(spark):
    rows = [BASE[0][:3] + (1.0,) + BASE[0][4:], BASE[1][:3] + (2.0,) + BASE[1][4:]]
    stg = stage_transactions(raw_rows(spark, rows)).withColumn("state", F.lit("CA")).withColumn(
        "transaction_date", F.lit("2019-01-01").cast("date"))
    m = marts.daily_state_metrics(stg).first()
    assert (m.median_amount, m.p95_amount, m.p99_amount) == (1.5, 1.95, 1.99)


@pytest.mark.parametrize("frauds,n,tier", [(1, 10, "HIGH"), (1, 11, "MEDIUM"), (1, 20, "MEDIUM"), (1, 21, "LOW")])
def test_risk_tiers(spark, frauds, n, tier):
    rows = [BASE[0][:1] + (f"m{i}",) + BASE[0][2:12] + (1 if i < frauds else 0,) for i in range(n)]
    p = marts.customer_risk_profile(stage_transactions(raw_rows(spark, rows))).first()
    assert p.risk_level == tier


def test_namesake_takes_earliest_row(spark):
    rows = [("2019-01-02 10:00",) + BASE[0][1:6] + ("F", "NY") + BASE[0][8:],
            ("2019-01-01 10:00",) + BASE[0][1:6] + ("M", "CA") + BASE[0][8:]]
    p = marts.customer_risk_profile(stage_transactions(raw_rows(spark, rows))).first()
    assert (p.state, p.gender, p.total_transactions) == ("CA", "M", 2)


def test_activity_span(spark):
    same_day = [("2019-01-01 10:00",) + BASE[0][1:], ("2019-01-01 11:00",) + BASE[0][1:]]
    p = marts.customer_risk_profile(stage_transactions(raw_rows(spark, same_day))).first()
    assert (p.days_active, p.transactions_per_day) == (0, None)
    span = [("2019-12-31 10:00",) + BASE[0][1:], ("2020-01-01 11:00",) + BASE[0][1:]]
    p = marts.customer_risk_profile(stage_transactions(raw_rows(spark, span))).first()
    assert (p.days_active, p.transactions_per_day) == (1, 2.0)


def test_high_risk_period_is_strict(spark):
    # Global rate 1/4; slot A at 3/8 (1.5x, not above), slot B at 4/8 (2x).
    rows = []
    for i in range(8):
        rows.append(("2019-01-07 10:00",) + BASE[0][1:12] + (1 if i < 3 else 0,))
    for i in range(8):
        rows.append(("2019-01-07 11:00",) + BASE[0][1:12] + (1 if i < 4 else 0,))
    for i in range(16):
        rows.append(("2019-01-07 12:00",) + BASE[0][1:12] + (1 if i < 1 else 0,))
    h = {r.transaction_hour: r.is_high_risk_period
         for r in marts.hourly_fraud_pattern(stage_transactions(raw_rows(spark, rows))).collect()}
    assert h[10] == 0 and h[11] == 1


def test_suspicious_needs_lift_and_five_frauds(spark):
    # Global rate 1/8 over 160 rows; merchants at 5/20, 4/4 and 5/10.
    rows = []
    def add(m, frauds, n):
        rows.extend([BASE[0][:1] + (m,) + BASE[0][2:12] + (1 if i < frauds else 0,) for i in range(n)])
    add("a", 5, 20)
    add("b", 4, 4)
    add("c", 5, 10)
    add("d", 6, 126)
    got = {r.merchant_name: r.is_suspicious
           for r in marts.merchant_analytics(stage_transactions(raw_rows(spark, rows))).collect()}
    assert (got["a"], got["b"], got["c"]) == (0, 0, 1)


def test_no_fraud_table(spark):
    rows = [b[:12] + (0,) for b in BASE]
    stg = stage_transactions(raw_rows(spark, rows))
    c = marts.fraud_by_category(stg).first()
    assert (c.fraud_amount, c.avg_fraud_amount, c.fraud_share, c.median_fraud_amount) == (0.0, None, None, None)
    h = marts.hourly_fraud_pattern(stg).collect()
    assert all(r.fraud_rate_multiplier is None and r.is_high_risk_period == 0 for r in h)
    m = marts.merchant_analytics(stg).collect()
    assert all(r.fraud_rate_multiplier is None and r.is_suspicious == 0 for r in m)


def test_ties_rank_by_key_under_any_partitioning(spark):
    rows = [b[:2] + (f"cat{i % 3}",) + b[3:12] + (0,) for i, b in enumerate(BASE * 2)]
    stg = stage_transactions(raw_rows(spark, rows))
    for parts in (1, 5):
        got = [(r.category, r.fraud_rate_rank) for r in marts.fraud_by_category(stg.repartition(parts)).collect()]
        assert sorted(got, key=lambda x: x[1]) == [("cat0", 1), ("cat1", 2), ("cat2", 3)]


def test_money_does_not_depend_on_partitioning(spark, data_root):
    from cardrisk.plans import jobs
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    one_part = marts.daily_state_metrics(stg.coalesce(1)).select("transaction_date", "state", "total_amount",
                                                                  "avg_check").collect()
    seven = marts.daily_state_metrics(stg.repartition(7)).select("transaction_date", "state", "total_amount",
                                                                  "avg_check").collect()
    assert sorted(map(tuple, one_part), key=str) == sorted(map(tuple, seven), key=str)


def test_empty_input_keeps_schemas(spark):
    stg = stage_transactions(spark.createDataFrame([], RAW_SCHEMA))
    assert stg.columns == STAGING_COLUMNS and stg.count() == 0
    for build in [marts.daily_state_metrics, marts.fraud_by_category, marts.fraud_by_state,
                  marts.customer_risk_profile, marts.hourly_fraud_pattern, marts.merchant_analytics]:
        assert build(stg).count() == 0
    assert reports.global_fraud_baseline(stg).first().fraud_fraction is None


def test_checks_fire_on_broken_rows(spark):
    rows = [BASE[0], BASE[0], BASE[1][:1] + (None,) + BASE[1][2:], BASE[2][:6] + ("X",) + BASE[2][7:],
            BASE[3][:3] + (-1.0,) + BASE[3][4:]]
    raw = raw_rows(spark, rows)
    r = {x.check_name: x.failures for x in quality.raw_source_checks(raw).collect()}
    assert r["not_null_merch"] == 1 and r["accepted_values_gender"] == 1
    s = {x.check_name: x.failures for x in quality.staging_checks(stage_transactions(raw)).collect()}
    assert s["unique_transaction_id"] == 1 and s["range_amount"] == 1 and s["not_null_merchant_name"] == 1
    assert quality.negative_amount_rows(stage_transactions(raw)).count() == 1


def test_mart_checks_fire_on_edited_marts(spark):
    stg = stage_transactions(raw_rows(spark, BASE))
    tables = {
        "daily_state_metrics": marts.daily_state_metrics(stg).limit(1).unionByName(
            marts.daily_state_metrics(stg).limit(1)),
        "fraud_by_category": marts.fraud_by_category(stg).withColumn("fraud_rate", F.lit(101.0)),
        "fraud_by_state": marts.fraud_by_state(stg).withColumn("fraud_transactions", F.lit(10).cast("long")),
        "customer_risk_profile": marts.customer_risk_profile(stg).limit(1).withColumn("risk_level", F.lit("LOW"))
        .withColumn("fraud_rate_pct", F.lit(12.0)),
        "hourly_fraud_pattern": marts.hourly_fraud_pattern(stg).limit(1).withColumn("day_of_week", F.lit(8))
        .withColumn("transaction_hour", F.lit(24)),
        "merchant_analytics": marts.merchant_analytics(stg),
    }
    got = {(x.table_name, x.check_name): x.failures for x in quality.mart_checks(tables).collect()}
    assert got[("daily_state_metrics", "unique_combination_transaction_date_state")] == 1
    assert got[("fraud_by_category", "range_fraud_rate")] == 1
    assert got[("hourly_fraud_pattern", "range_day_of_week")] == 1
    assert got[("hourly_fraud_pattern", "range_transaction_hour")] == 1
    assert quality.category_fraud_rate_bounds(tables["fraud_by_category"]).count() == 1
    assert quality.state_fraud_count_consistency(tables["fraud_by_state"]).count() == 6
    assert quality.customer_risk_level_consistency(tables["customer_risk_profile"]).count() == 1
    assert len(got) == 39


def test_staging_without_unused_columns(spark):
    stg = stage_transactions(raw_rows(spark, BASE))
    assert stg.count() == 6 and not math.isnan(stg.agg(F.sum("distance_km")).first()[0])


def test_violations_of_any_kind_of_check(spark):
    from cardrisk.operators import quality as q

    df = spark.createDataFrame([(1, "a", 5), (1, None, 20), (2, "z", None), (None, "a", 5), (1, None, 20)], "k int, s string, n int")
    checks = [q.not_null("s"), q.accepted("s", ["a"]), q.between("n", 6, 10), q.unique("k"), q.unique("s", "n")]
    got = sorted(map(tuple, q.violations(df, checks).collect()), key=str)
    assert got == sorted([
        ("not_null_s", 1, None, 20), ("not_null_s", 1, None, 20), ("accepted_values_s", 2, "z", None),
        ("range_n", 1, "a", 5), ("range_n", None, "a", 5), ("range_n", 1, None, 20), ("range_n", 1, None, 20),
        ("unique_k", 1, "a", 5), ("unique_k", 1, None, 20), ("unique_k", 1, None, 20),
        ("unique_s_n", 1, "a", 5), ("unique_s_n", None, "a", 5), ("unique_s_n", 1, None, 20), ("unique_s_n", 1, None, 20)], key=str)
    assert q.violations(df, []).collect() == []
