"""Refresh, incremental merges, fraud rings, sketches and models, checked
against batch recomputation, brute force or their stated bounds."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brute import components
from cardrisk.operators import graph, marts, sketches
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans import incremental, jobs, loads, refresh
from cardrisk.sources.exports import parse_export_lines
from cardrisk.sources.tables import latest_snapshot, read_snapshot
from compare import diff_frames


def test_full_refresh_rerun_gives_same_tables(spark, data_root, scratch):
    raw = jobs.raw(spark, f"{data_root}/sf0.001")
    first = refresh.full_refresh(spark, raw, scratch)
    counts1 = {r.table_name: r.row_count for r in refresh.row_counts(spark, first).collect()}
    second = refresh.full_refresh(spark, raw, scratch)
    counts2 = {r.table_name: r.row_count for r in refresh.row_counts(spark, second).collect()}
    assert counts1 == counts2 and counts1["staging_transactions"] == raw.count() and len(counts1) == 7
    assert latest_snapshot(spark, scratch, "fraud_by_state") == second["fraud_by_state"]
    a = spark.read.parquet(first["merchant_analytics"]).toPandas()
    b = read_snapshot(spark, scratch, "merchant_analytics").toPandas()
    assert not diff_frames(a, b)


def _union_raw(spark, data_dir):
    new = parse_export_lines(jobs.export_lines(spark, data_dir)).rows.drop("file_name", "line_number")
    return jobs.raw(spark, data_dir).unionByName(new)


def test_incremental_daily_merge_equals_rebuild(spark, data_root, scratch):
    d = f"{data_root}/odd"
    merged = incremental.merge_daily_state(spark, jobs.raw(spark, d), jobs.export_lines(spark, d), scratch)
    rebuilt = marts.daily_state_metrics(stage_transactions(_union_raw(spark, d)))
    assert not diff_frames(merged.toPandas(), rebuilt.toPandas())
    rerun = incremental.merge_daily_state(spark, jobs.raw(spark, d), jobs.export_lines(spark, d), scratch)
    assert not diff_frames(rerun.toPandas(), rebuilt.toPandas())


def test_incremental_customer_merge_equals_rebuild(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    merged = incremental.merge_customer_profiles(spark, jobs.raw(spark, d), jobs.export_lines(spark, d), scratch)
    rebuilt = marts.customer_risk_profile(stage_transactions(_union_raw(spark, d)))
    assert not diff_frames(merged.toPandas(), rebuilt.toPandas())


def test_fraud_rings_match_union_find(spark, data_root):
    stg = jobs.staged(spark, f"{data_root}/odd")
    got = {r.customer_id: (r.component_id, r.component_customers, r.component_merchants)
           for r in graph.fraud_ring_components(stg).collect()}
    edges = [(r.customer_id, r.merchant_name) for r in stg.filter(
        (F.col("is_fraud") == 1) & F.col("customer_id").isNotNull() & F.col("merchant_name").isNotNull()
    ).select("customer_id", "merchant_name").collect()]
    assert got == components(edges)


def test_approximate_percentiles_within_rank_bounds(spark, data_root):
    stg = jobs.staged(spark, f"{data_root}/sf0.01")
    approx = sketches.approx_daily_state_percentiles(stg).toPandas()
    amounts = stg.filter(F.col("amount").isNotNull()).groupBy("transaction_date", "state").agg(
        F.sort_array(F.collect_list("amount")).alias("a")).toPandas()
    by_key = {(r.transaction_date, r.state): list(r.a) for r in amounts.itertuples()}
    for r in approx.itertuples():
        vals = by_key.get((r.transaction_date, r.state), [])
        for p, v in [(0.5, r.approx_median_amount), (0.95, r.approx_p95_amount), (0.99, r.approx_p99_amount)]:
            if not vals:
                assert v is None or v != v
                continue
            k = len(vals)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rank - p * k) <= 0.01 * k + 1 for rank in ranks)


def test_approximate_distincts_within_bounds(spark, data_root):
    stg = jobs.staged(spark, f"{data_root}/sf0.01")
    got = sketches.approx_distinct_customers_by_state_day(stg).toPandas()
    exact = stg.groupBy("transaction_date", "state").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("merchant_name").alias("m")).toPandas()
    m = got.merge(exact, on=["transaction_date", "state"])
    for approx, true in [(m.approx_unique_customers, m.c), (m.approx_unique_merchants, m.m)]:
        small = true <= 100
        assert (approx[small] == true[small]).all()
        assert ((approx - true).abs() <= 0.05 * true).all()


def test_heavy_hitters_bounds(spark, data_root):
    raw = jobs.raw(spark, f"{data_root}/sf0.01")
    counts = raw.filter(F.col("merch").isNotNull()).groupBy("merch").count().toPandas()
    n = counts["count"].sum()
    got = {r.merch: r.approx_count for r in sketches.heavy_hitter_merchants(raw).collect()}
    must = set(counts[counts["count"] >= 0.01 * n].merch)
    banned = set(counts[counts["count"] < 0.009 * n].merch)
    assert must <= set(got) and not (banned & set(got))
    exact = dict(zip(counts.merch, counts["count"]))
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_distributed_ranks_match_single_task(spark, data_root):
    from cardrisk.operators.ranking import whole_table_ranks

    stg = jobs.staged(spark, f"{data_root}/sf0.01")
    g = stg.filter(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(
        F.coalesce(F.sum(F.col("amount").cast("decimal(18,6)")), F.lit(0)).alias("t"))
    order = {"rk": [F.col("t").desc(), F.col("merchant_name").asc()]}
    w = Window.orderBy(*order["rk"])
    small = g.select("*", F.row_number().over(w).alias("rk"), F.sum("t").over(w).cast("double").alias("run")).toPandas()
    big = whole_table_ranks(g.repartition(5), order, running_sums={"run": "t"}).toPandas()
    a = small.sort_values("rk").reset_index(drop=True)
    b = big.sort_values("rk").reset_index(drop=True)
    assert list(a.merchant_name) == list(b.merchant_name) and list(a.rk) == list(range(1, len(a) + 1))
    assert all(abs(x - y) <= 1e-6 * max(1.0, abs(x)) for x, y in zip(a.run, b.run))


def test_quality_report_by_layer(spark, data_root):
    from cardrisk.operators import quality

    d = f"{data_root}/sf0.001"
    stg = jobs.staged(spark, d)
    tables = refresh.build_marts(stg)
    only_raw = quality.quality_report(jobs.raw(spark, d), stg, tables, jobs.states(spark, d), layers=("raw",))
    assert {r.layer for r in only_raw.collect()} == {"raw"} and only_raw.count() == 8
    full = quality.quality_report(jobs.raw(spark, d), stg, tables, jobs.states(spark, d))
    assert full.count() == 8 + 5 + 29 + 39 + 5


def test_fraud_ring_long_chain(spark):
    # Made-up chain c00 - m00 - c01 - m01 - ... plus a separate pair.
    rows = []
    for i in range(60):
        rows.append((1, f"c{i:02d}", f"m{i:02d}"))
        rows.append((1, f"c{i + 1:02d}", f"m{i:02d}"))
    rows += [(1, "z1", "mz"), (1, "z2", "mz"), (0, "z3", "mz")]
    stg = spark.createDataFrame(rows, "is_fraud int, customer_id string, merchant_name string")
    got = {r.customer_id: (r.component_id, r.component_customers, r.component_merchants)
           for r in graph.fraud_ring_components(stg).collect()}
    assert got == components([(c, m) for f, c, m in rows if f == 1])
    assert got["c60"] == ("c00", 61, 60) and got["z2"] == ("z1", 2, 1)


def _at_hour(hour):
    import datetime

    return datetime.datetime(2025, 1, 6, hour, 0)
