"""Large and odd values, and tables stored in several files."""

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.keys import amount_text
from cardrisk.operators.timelines import customer_velocity_24h
from cardrisk.plans import jobs
from cardrisk.session import new_run_id
from cardrisk.sources.exports import parse_export_lines
from cardrisk.sources.tables import publish_snapshot, read_snapshot


def test_long_quoted_field_stays_whole(spark):
    text = "x" * 1_500_000
    lines = [("a.csv", 1, '"merch","amount"'), ("a.csv", 2, f'"{text}",5')]
    rows = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_number long, line string")).rows
    assert rows.select(F.length("merch"), "amount").collect() == [(1_500_000, 5.0)]


@pytest.mark.parametrize("amount, text", [
    (1e-11, "0.00000000001"), (-2e12, "-2000000000000"), (100.0, "100"), (0.0, "0"), (43.5, "43.5"), (None, None)])
def test_amount_text_has_every_digit(spark, amount, text):
    got = spark.createDataFrame([(amount,)], "a double").select(amount_text("a").alias("t")).first()
    assert got["t"] == text


def test_newest_of_quick_snapshots_is_read(spark, scratch):
    for i in range(5):
        publish_snapshot(spark.range(i, i + 1), scratch, "t")
        assert [r.id for r in read_snapshot(spark, scratch, "t").collect()] == [i]
    ids = [new_run_id() for _ in range(50)]
    assert ids == sorted(ids)


def test_velocity_counts_exactly_one_day(spark):
    rows = [("a", "c", "2025-01-01 10:00:00", 1.0, 0), ("b", "c", "2025-01-02 10:00:00", 2.0, 0),
            ("d", "c", "2025-01-02 10:00:00", 4.0, 0), ("e", "c", "2025-01-02 10:00:01", None, 0)]
    stg = spark.createDataFrame(rows, "transaction_id string, customer_id string, t string, amount double, is_fraud int")
    stg = stg.withColumn("transaction_time", F.col("t").cast("timestamp_ntz"))
    got = {r.transaction_id: (r.txn_count_24h, r.amount_sum_24h) for r in customer_velocity_24h(stg).collect()}
    assert got == {"a": (1, 1.0), "b": (3, 7.0), "d": (3, 7.0), "e": (3, 6.0)}


def test_streams_read_tables_of_several_files(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/card_transactions.parquet").repartition(3).write.parquet(f"{scratch}/card_transactions.parquet")
    parts = sorted(map(tuple, jobs.streaming_daily_state_counts(spark, scratch).collect()), key=str)
    whole = sorted(map(tuple, jobs.streaming_daily_state_counts(spark, f"{data_root}/sf0.001").collect()), key=str)
    assert parts == whole
