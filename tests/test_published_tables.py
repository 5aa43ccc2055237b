"""Tables stored by date, ordered reports, loads over several lines or batches, and changes after a load."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import marts
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans import jobs, loads, merchant_watch
from cardrisk.plans.reports import publish_reports
from cardrisk.sources.dates import read_dates, write_dates
from cardrisk.sources.exports import LINE_SCHEMA, join_quoted_lines, read_export_files
from cardrisk.sources.tables import latest_snapshot, raw_table
from cardrisk.streaming import jobs as streams

DAY = datetime.date


def dated(spark, rows):
    return spark.createDataFrame(rows, "x int, transaction_date date")


def test_rewritten_dates_replace_earlier_ones(spark, scratch):
    d1, d2, d3 = DAY(2025, 1, 1), DAY(2025, 1, 2), DAY(2025, 1, 3)
    write_dates(dated(spark, [(1, d1), (1, d1), (2, d2), (9, None)]), scratch, "t")
    stopped = write_dates(dated(spark, [(5, d1)]), scratch, "t")
    os.rename(f"{stopped}/_SUCCESS", f"{stopped}/_stopped")  # as if the write had ended before its commit
    assert sorted(r.x for r in read_dates(spark, scratch, "t").collect()) == [1, 1, 2, 9]
    for _ in range(2):
        write_dates(dated(spark, [(3, d2), (4, d3)]), scratch, "t")
    got = sorted(map(tuple, read_dates(spark, scratch, "t").collect()), key=str)
    assert got == sorted([(1, d1), (1, d1), (3, d2), (4, d3), (9, None)], key=str)
    bounded = read_dates(spark, scratch, "t", first=d2, last=d2)
    assert [tuple(r) for r in bounded.collect()] == [(3, d2)]
    assert all("transaction_date=2025-01-02" in f for f in bounded.inputFiles())
    assert read_dates(spark, scratch, "none", "x int").columns == ["x", "transaction_date"]
    write_dates(dated(spark, [(7, None)]), scratch, "undated")
    assert [tuple(r) for r in read_dates(spark, scratch, "undated").collect()] == [(7, None)]


def test_risk_changes_equal_the_two_full_marts(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    raw, lines = jobs.raw(spark, d), jobs.export_lines(spark, d)
    columns = ["merchant_name", "merchant_clean_name", "risk_level", "is_suspicious", "total_transactions", "fraud_transactions"]
    runs = [merchant_watch.risk_changes_after_load(raw, lines, scratch).collect() for _ in range(2)]  # a rerun compares the same versions

    def mart(rows):
        return {(r[0], r[1]): tuple(r)[2:] for r in marts.merchant_analytics(stage_transactions(rows)).select(*columns).collect()}

    before, after = mart(raw), mart(raw_table(spark, [f"{d}/card_transactions.parquet"], scratch))
    expected = set()
    for key, now in after.items():
        old = before.get(key, (None, None))
        if old[:2] != now[:2]:
            expected.add((*key, old[0], now[0], old[1], now[1], *now[2:]))
    assert expected and all({tuple(r) for r in run} == expected for run in runs)
    later = spark.createDataFrame([("new.csv", 1, "merch,amount,target"), ("new.csv", 2, "Shop made up for this test,5,0")], LINE_SCHEMA)
    assert [r.merchant_name for r in merchant_watch.risk_changes_after_load(raw, later, scratch).filter("risk_level_before is null").collect()] == ["Shop made up for this test"]


def test_large_marts_are_published_in_order(spark, data_root, scratch):
    stg = jobs.staged(spark, f"{data_root}/odd").persist()
    built = {name: getattr(marts, name)(stg).persist() for name in ("daily_state_metrics", "customer_risk_profile", "merchant_analytics")}
    index = publish_reports(built, scratch).toPandas()

    def text(x):
        return (x is None, str(x))

    orders = {
        "daily_state_metrics": lambda r: (r.transaction_date is None, -(r.transaction_date or DAY.min).toordinal(), -r.total_transactions, text(r.transaction_date), text(r.state)),
        "customer_risk_profile": lambda r: (-r.fraud_transactions / r.total_transactions, -r.total_transactions, text(r.customer_id), text(r.customer_full_name)),
        "merchant_analytics": lambda r: (-r.fraud_rate, -r.total_transactions, text(r.merchant_name), text(r.merchant_clean_name)),
    }
    for name, order in orders.items():
        rows = sorted(built[name].collect(), key=order)
        got = index[index.report == name].sort_values("position")
        assert list(got.position) == list(range(1, len(rows) + 1))
        assert list(got.key_2) == [None if r[1] is None else str(r[1]) for r in rows]
        stored = spark.read.parquet(latest_snapshot(spark, scratch, f"{name}_report"))
        files = stored.groupBy(F.input_file_name().alias("f")).agg(F.min("position").alias("a"), F.max("position").alias("b")).orderBy("f").collect()
        assert all(x.b < y.a for x, y in zip(files, files[1:])) and set(built[name].columns) < set(stored.columns)
    for name, order in orders.items():
        rows = getattr(marts, name)(stg, ordered=True).collect()
        leading = [order(r)[:-2] for r in rows]
        assert leading == sorted(leading)


# Made-up lines of a file whose quoted fields hold line breaks.
BROKEN = ["merch,street,amount,target", 'Shop,"1 Main St', 'Apt ""2""', '",5,0', "Plain,2 Elm St,6,1", '"A', '","', '",7,0', "", 'Open,"3 Oak', "Lost,4 Ash,8,0"]


@pytest.mark.parametrize("block", [2, 100])
def test_records_may_run_over_several_lines(spark, scratch, monkeypatch, block):
    from cardrisk.sources import exports

    monkeypatch.setattr(exports, "_LINES", block)
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(BROKEN, 1)], LINE_SCHEMA)
    report = loads.load_exports(join_quoted_lines(lines), scratch)
    rows = {r.line_number: (r.merch, r.street, r.amount) for r in loads.loaded_rows(spark, report).collect()}
    assert rows == {2: ("Shop", '1 Main St\nApt "2"\n', 5.0), 5: ("Plain", "2 Elm St", 6.0), 6: ("A\n", "\n", 7.0)}
    assert [(r.line_number, r.reason) for r in loads.quarantined_lines(spark, report).collect()] == [(10, "unclosed_quote")]
    assert report.total_rows == 3


def test_large_files_keep_line_numbers_across_blocks(spark, scratch):
    os.makedirs(f"{scratch}/in")
    texts = {name: [f"{name} {i} " + "x" * (i % 50) for i in range(n)] for name, n in (("a", 3000), ("b", 1), ("c", 700))}
    for name, rows in texts.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        lines = read_export_files(spark, f"{scratch}/in")
        got = {(os.path.basename(r.file_name), r.line_number): r.line for r in lines.collect()}
        assert lines.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i): t for name, rows in texts.items() for i, t in enumerate(rows, 1)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_streamed_lines_may_land_before_their_header(spark, data_root, scratch, order):
    lines = spark.read.parquet(f"{data_root}/sf0.001/export_lines.parquet")
    parts = [lines.filter("line_number = 1"), lines.filter("line_number > 1 and line_number % 2 = 0"), lines.filter("line_number > 1 and line_number % 2 = 1")]
    for i in order:  # one micro-batch each
        parts[i].coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = streams.stream_export_load(spark, streams.StreamSource(f"{scratch}/in"), f"{scratch}/out")
    whole = loads.loaded_rows(spark, loads.load_exports(lines, f"{scratch}/batch"))
    assert got.count() == whole.count() and got.select(whole.columns).exceptAll(whole).count() == 0
