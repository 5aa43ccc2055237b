"""Streaming jobs end equal to their batch counterparts, also across a restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import marts, reports
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans import jobs
from cardrisk.schema import RAW_SCHEMA
from cardrisk.sources.tables import latest_snapshot
from cardrisk.streaming import jobs as streams
from compare import diff_frames


def _split_source(data_root, folder, parts=4):
    """Copy the raw table into several files, as they would land over time."""
    table = pq.read_table(f"{data_root}/sf0.001/card_transactions.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return table


def test_daily_counts_survive_restart(spark, data_root, scratch):
    src = f"{scratch}/landing"
    _split_source(data_root, src)
    source = streams.StreamSource(src, files_per_batch=1)
    root = f"{scratch}/out"
    streams.stream_daily_state_counts(spark, source, root)
    again = streams.stream_daily_state_counts(spark, source, root)
    batch = marts.daily_state_metrics(jobs.staged(spark, f"{data_root}/sf0.001")).select(*again.columns)
    assert not diff_frames(again.toPandas(), batch.toPandas())


def test_staging_stream_keeps_every_row(spark, data_root, scratch):
    src = f"{scratch}/landing"
    table = _split_source(data_root, src)
    out = streams.stream_staging(spark, streams.StreamSource(src, files_per_batch=2), f"{scratch}/out")
    assert out.count() == table.num_rows
    batch = jobs.staged(spark, f"{data_root}/sf0.001").select(*out.columns)
    assert not diff_frames(out.toPandas(), batch.toPandas())


def test_suspicious_set_matches_batch(spark, data_root, scratch):
    src = f"{scratch}/landing"
    _split_source(data_root, src)
    got = streams.stream_suspicious_merchants(spark, streams.StreamSource(src, files_per_batch=1), f"{scratch}/out")
    stg = jobs.staged(spark, f"{data_root}/sf0.001")
    want = marts.merchant_analytics(stg).filter(F.col("is_suspicious") == 1).select(*got.columns)
    assert not diff_frames(got.toPandas(), want.toPandas())


def test_lateness_sets_aside_rows_of_closed_hours(spark, scratch):
    # Made-up feed: the second file carries an event from an hour long closed.
    src = f"{scratch}/landing"
    os.makedirs(src)
    base = ("fraud_Shop", "cat", 10.0, "A", "B", "M", "s", "c", "TX", "00001", 30.0, -97.0, 1, "j", 30.1, -97.1)
    first = [("2025-01-01 10:00",) + base + (0,), ("2025-01-01 15:00",) + base + (1,)]
    second = [("2025-01-01 09:30",) + base + (1,), ("2025-01-01 14:30",) + base + (0,), ("bad",) + base + (0,)]
    spark.createDataFrame(first, RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/f1")
    spark.createDataFrame(second, RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/f2")
    for i, d in enumerate(["f1", "f2"]):
        part = [f for f in os.listdir(f"{scratch}/{d}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/{d}/{part}", f"{src}/batch-{i}.parquet")
        os.utime(f"{src}/batch-{i}.parquet", (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    root = f"{scratch}/out"
    counts = streams.stream_hourly_counts_with_lateness(
        spark, streams.StreamSource(src, files_per_batch=1), root, allowed_lateness_hours=2)
    got = {str(r.hour_start): (r.total_transactions, r.fraud_transactions) for r in counts.collect()}
    assert got == {"2025-01-01 10:00:00": (1, 0), "2025-01-01 15:00:00": (1, 1), "2025-01-01 14:00:00": (1, 0)}
    aside = {r.reason for r in streams.late_rows(spark, root).collect()}
    assert aside == {"after_close", "unparsed_time"}


def test_export_stream_loads_like_batch(spark, data_root, scratch):
    from cardrisk.sources.exports import parse_export_lines

    lines = spark.read.parquet(f"{data_root}/sf0.01/export_lines.parquet")
    src = f"{scratch}/landing"
    # Each landed file holds whole export files, as the stream expects.
    lines.repartition(3, "file_name").write.parquet(src)
    got = streams.stream_export_load(spark, streams.StreamSource(src, files_per_batch=1), f"{scratch}/out")
    want = parse_export_lines(lines).rows.select(*got.columns)
    assert not diff_frames(got.toPandas(), want.toPandas())


def test_compacted_state_reads_like_all_batches(spark, data_root, scratch):
    src = f"{scratch}/landing"
    table = _split_source(data_root, src, parts=4)
    root = f"{scratch}/out"
    keys = ["transaction_date", "state"]
    # First half of the files, compaction, then the rest.
    os.rename(f"{src}/part-002.parquet", f"{scratch}/part-002.parquet")
    os.rename(f"{src}/part-003.parquet", f"{scratch}/part-003.parquet")
    source = streams.StreamSource(src, files_per_batch=1)
    streams.stream_daily_state_counts(spark, source, root)
    assert streams.compact_updates(spark, root, "daily_state_updates", keys) is not None
    for f in ["part-002.parquet", "part-003.parquet"]:
        os.rename(f"{scratch}/{f}", f"{src}/{f}")
    got = streams.stream_daily_state_counts(spark, source, root)
    batch = marts.daily_state_metrics(jobs.staged(spark, f"{data_root}/sf0.001")).select(*got.columns)
    assert not diff_frames(got.toPandas(), batch.toPandas()) and table.num_rows > 0


def test_streams_without_files_are_empty(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i, job in enumerate((streams.stream_daily_state_counts, streams.stream_hourly_fraud_counts, streams.stream_suspicious_merchants, streams.stream_export_load)):
        got = job(spark, streams.StreamSource(f"{scratch}/in"), f"{scratch}/{i}")
        assert got.columns and got.count() == 0


def test_sinks_compact_themselves_and_resume_after_a_stop(spark, data_root, scratch, monkeypatch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/card_transactions.parquet").select(*RAW_SCHEMA.names)
    raw.repartition(5).write.parquet(f"{scratch}/in")
    source = streams.StreamSource(f"{scratch}/in", files_per_batch=1)
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    append, written = streams.append_batch, []

    def stop_at_third(df, root, name, batch_id, **kwargs):
        out = append(df, root, name, batch_id, **kwargs)
        written.append(batch_id)
        if len(written) == 3:
            raise RuntimeError("stopped")
        return out

    with monkeypatch.context() as m:
        m.setattr(streams, "append_batch", stop_at_third)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_hourly_fraud_counts(spark, source, f"{scratch}/out")
    got = streams.stream_hourly_fraud_counts(spark, source, f"{scratch}/out")
    clean = streams.stream_hourly_fraud_counts(spark, source, f"{scratch}/clean")
    assert got.exceptAll(clean).count() == 0 and got.count() == clean.count()
    assert latest_snapshot(spark, f"{scratch}/out", "hourly_updates_compacted") is not None
