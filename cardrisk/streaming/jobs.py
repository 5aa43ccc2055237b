"""Streaming jobs: staging, running totals, suspicious merchants, event-time
hourly counts with a lateness allowance, and export-file loading.

Every job reads files as they land in a folder (``readStream``), keeps its
progress in a checkpoint folder, and writes through a sink that makes a
replayed micro-batch harmless:

* stateless jobs use the file sink, whose commit log lists each batch's
  files once;
* aggregations run in update mode and write each micro-batch's changed
  groups as a batch folder named by the batch id; a replayed batch id is
  skipped. The current table is, per key, the row of the newest batch.

``trigger(availableNow=True)`` processes what has landed and stops, which
suits scheduled runs; pass a processing-time trigger for a long-running job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.functions import epoch_seconds, money, pct, ratio
from cardrisk.functions import round_half_even as rnd
from cardrisk.operators import measures as M
from cardrisk.operators.flags import MERCHANT_KEYS, SLOT_KEYS
from cardrisk.operators.staging import stage_transactions
from cardrisk.schema import RAW_SCHEMA
from cardrisk.sources.exports import LINE_SCHEMA, parse_export_lines
from cardrisk.sources.tables import (
    append_batch,
    committed_batches,
    latest_snapshot,
    publish_snapshot,
    read_appended,
)

BATCH = "_batch"
COMPACT_EVERY = 50


@dataclass(frozen=True)
class StreamSource:
    """Files of one table landing in ``folder``; ``pattern`` selects them by
    name and ``files_per_batch`` bounds a micro-batch."""

    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.pattern)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def _run(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
    return query


def _batch_sink(root: str, name: str, keys: list[str]):
    """Appends each batch's updated rows; every ``COMPACT_EVERY`` batches they are folded into a snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _, wrote = append_batch(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), root, name, f"{batch_id:012d}")
        if not wrote:  # a stop came after the write: the rows are there, but the stream's state still has to be stored
            batch.write.format("noop").mode("overwrite").save()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_updates(batch.sparkSession, root, name, keys)

    return write


def _updates(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest compacted snapshot (if any) plus the batches committed after it."""
    base_path = latest_snapshot(spark, root, f"{name}_compacted")
    base = spark.read.parquet(base_path) if base_path else None
    upto = base.agg(F.max(BATCH)).first()[0] if base is not None else None
    folders = [
        folder for batch, folder in sorted(committed_batches(spark, root, name).items())
        if upto is None or int(batch) > upto
    ]
    later = spark.read.parquet(*folders) if folders else None
    if base is None:
        return later
    return base if later is None else base.unionByName(later)


def latest_per_key(spark: SparkSession, root: str, name: str, keys: list[str],
                   keep_batch: bool = False, schema: StructType | None = None) -> DataFrame | None:
    """Current state of an update-mode sink: per key, the newest batch's row. Before the
    first batch it is an empty table of ``schema``, or None without one."""
    updates = _updates(spark, root, name)
    if updates is None:
        return None if schema is None else spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    out = updates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return out if keep_batch else out.drop(BATCH)


def compact_updates(spark: SparkSession, root: str, name: str, keys: list[str]) -> str | None:
    """Fold an update-mode sink's batches into one snapshot stamped with the
    batches it covers, so reads of a long-running stream stay bounded by the
    number of keys rather than the number of micro-batches. Batch folders are
    left in place; readers skip those the snapshot covers."""
    current = latest_per_key(spark, root, name, keys, keep_batch=True)
    if current is None:
        return None
    covered = _updates(spark, root, name).agg(F.max(BATCH)).first()[0]
    return publish_snapshot(current.withColumn(BATCH, F.lit(covered).cast("long")), root, f"{name}_compacted")


STREAM_STAGING_COLUMNS = [
    "transaction_id", "transaction_time", "transaction_date", "transaction_hour", "day_of_week", "merchant_name",
    "category", "amount", "amount_bucket", "is_large_transaction", "customer_id", "state", "distance_km", "is_fraud",
]


def stream_staging(spark: SparkSession, source: StreamSource, root: str, trigger: dict | None = None) -> DataFrame:
    """Stage raw rows as they arrive into ``<root>/staging`` (file sink)."""
    staged = stage_transactions(source.read(spark, RAW_SCHEMA)).select(*STREAM_STAGING_COLUMNS)
    writer = staged.writeStream.format("parquet").option("path", f"{root}/staging")
    _run(writer, f"{root}/_checkpoints/staging", trigger)
    return spark.read.parquet(f"{root}/staging")


def stream_daily_state_counts(spark: SparkSession, source: StreamSource, root: str,
                              trigger: dict | None = None) -> DataFrame:
    """Running per-day, per-state totals; late rows count in their own date."""
    keys = ["transaction_date", "state"]
    staged = stage_transactions(source.read(spark, RAW_SCHEMA))
    agg = staged.groupBy(*keys).agg(
        M.n_rows().alias("total_transactions"),
        M.n_where(M.is_fraud()).alias("fraud_transactions"),
        M.n_where(M.is_large()).alias("large_transactions"),
        F.sum(money("amount")).alias("_sum"),
        F.sum(F.when(M.is_fraud(), money("amount"))).alias("_sum_f"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_batch_sink(root, "daily_state_updates", keys))
    _run(writer, f"{root}/_checkpoints/daily_state", trigger)
    cur = latest_per_key(spark, root, "daily_state_updates", keys, schema=agg.schema)
    return cur.select(
        *keys, "total_transactions", "fraud_transactions", "large_transactions",
        rnd(F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)), 2).alias("total_amount"),
        rnd(F.coalesce(F.col("_sum_f").cast("double"), F.lit(0.0)), 2).alias("fraud_amount"),
    )


def stream_hourly_fraud_counts(spark: SparkSession, source: StreamSource, root: str,
                               trigger: dict | None = None) -> DataFrame:
    """Running weekday-by-hour transaction and fraud counts."""
    staged = stage_transactions(source.read(spark, RAW_SCHEMA))
    agg = staged.groupBy(*SLOT_KEYS).agg(
        M.n_rows().alias("total_transactions"), M.n_where(M.is_fraud()).alias("fraud_transactions")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_batch_sink(root, "hourly_updates", SLOT_KEYS))
    _run(writer, f"{root}/_checkpoints/hourly", trigger)
    cur = latest_per_key(spark, root, "hourly_updates", SLOT_KEYS, schema=agg.schema)
    return cur.select(
        *SLOT_KEYS, "total_transactions", "fraud_transactions",
        rnd(pct(F.col("fraud_transactions"), F.col("total_transactions")), 4).alias("fraud_rate"),
    )


def stream_suspicious_merchants(spark: SparkSession, source: StreamSource, root: str,
                                params: RiskParams = DEFAULT_PARAMS, trigger: dict | None = None) -> DataFrame:
    """Per-merchant running counts; the suspicious set is evaluated against the
    whole stream's fraud fraction, re-added from all merchants' counts."""
    staged = stage_transactions(source.read(spark, RAW_SCHEMA))
    agg = staged.groupBy(*MERCHANT_KEYS).agg(M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_batch_sink(root, "merchant_updates", MERCHANT_KEYS))
    _run(writer, f"{root}/_checkpoints/merchants", trigger)
    cur = latest_per_key(spark, root, "merchant_updates", MERCHANT_KEYS, schema=agg.schema)
    g = cur.crossJoin(F.broadcast(cur.agg(ratio(F.sum("f"), F.sum("n")).alias("_G"))))
    rate = ratio(F.col("f"), F.col("n"))
    flagged = g.filter((rate > F.col("_G") * F.lit(params.merchant_lift)) & (F.col("f") >= params.merchant_min_fraud))
    return flagged.select(
        *MERCHANT_KEYS, F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions")
    )


HOUR = 3600


def stream_hourly_counts_with_lateness(spark: SparkSession, source: StreamSource, root: str,
                                       allowed_lateness_hours: int = 2, trigger: dict | None = None) -> DataFrame:
    """Hourly fraud counts over event time with a lateness allowance.

    The watermark of a micro-batch is the latest event time seen in earlier
    batches minus the allowance; an hour closes once its end passes the
    watermark. A row whose hour has closed when it arrives, or whose time
    does not parse, is set aside in ``late_rows`` instead of being counted.
    Each batch stores its counts, its set-aside rows and its latest event
    time under its batch id, so replays are skipped and the watermark is
    rebuilt from committed batches alone.
    """
    allowance = allowed_lateness_hours * HOUR

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each mark carries the running latest event time, so only the
        # previous batch's mark is read.
        earlier = sorted(b for b in committed_batches(spark, root, "event_marks") if int(b) < batch_id)
        seen = None
        if earlier:
            folder = committed_batches(spark, root, "event_marks")[earlier[-1]]
            seen = spark.read.parquet(folder).first()["max_event"]
        wm = None if seen is None else seen - allowance
        staged = stage_transactions(batch).select(
            "transaction_id", "transaction_time", "is_fraud", epoch_seconds(F.col("transaction_time")).alias("_s")
        )
        hour_end = (F.floor(F.col("_s") / HOUR) + 1) * HOUR
        closed = F.lit(False) if wm is None else hour_end <= F.lit(wm)
        late = F.col("_s").isNull() | closed
        tagged = staged.withColumn("_late", late).persist()
        counts = tagged.filter(~F.col("_late")).groupBy(F.floor(F.col("_s") / HOUR).alias("hour_index")).agg(
            M.n_rows().alias("total_transactions"), M.n_where(M.is_fraud()).alias("fraud_transactions")
        )
        append_batch(counts.withColumn(BATCH, F.lit(batch_id)), root, "hour_counts", f"{batch_id:012d}")
        aside = tagged.filter(F.col("_late")).select(
            "transaction_id", "transaction_time", "is_fraud",
            F.when(F.col("_s").isNull(), "unparsed_time").otherwise("after_close").alias("reason"),
        )
        append_batch(aside.withColumn(BATCH, F.lit(batch_id)), root, "late_rows", f"{batch_id:012d}")
        mark = tagged.agg(F.greatest(F.max("_s"), F.lit(seen).cast("long")).alias("max_event")).withColumn(
            BATCH, F.lit(batch_id))
        append_batch(mark, root, "event_marks", f"{batch_id:012d}")
        tagged.unpersist()

    writer = source.read(spark, RAW_SCHEMA).writeStream.foreachBatch(process)
    _run(writer, f"{root}/_checkpoints/lateness", trigger)
    counts = read_appended(spark, root, "hour_counts")
    marks = read_appended(spark, root, "event_marks")
    if counts is None:
        return spark.createDataFrame(
            [], "hour_start timestamp_ntz, total_transactions bigint, fraud_transactions bigint, "
                "fraud_rate double, is_closed boolean"
        )
    final_wm = marks.agg((F.max("max_event") - F.lit(allowance)).alias("_wm"))
    hourly = counts.groupBy("hour_index").agg(
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("fraud_transactions").cast("long").alias("fraud_transactions"),
    ).crossJoin(F.broadcast(final_wm))
    start = F.timestamp_add("HOUR", F.col("hour_index"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return hourly.select(
        start.alias("hour_start"), "total_transactions", "fraud_transactions",
        rnd(pct(F.col("fraud_transactions"), F.col("total_transactions")), 4).alias("fraud_rate"),
        F.coalesce(((F.col("hour_index") + 1) * HOUR) <= F.col("_wm"), F.lit(False)).alias("is_closed"),
    )


def late_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows that the lateness job set aside."""
    return read_appended(spark, root, "late_rows")


def _with_headers(batch: DataFrame, root: str, batch_id: str) -> DataFrame:
    """The lines that can be parsed now, with their files' headers. Lines whose header has not come yet wait in a table."""
    spark = batch.sparkSession

    def stored(name: str) -> DataFrame:
        # A batch that is run again after a stop must not see what it stored itself.
        folders = [folder for b, folder in committed_batches(spark, root, name).items() if b < batch_id]
        return spark.read.parquet(*folders) if folders else spark.createDataFrame([], LINE_SCHEMA)

    new_headers, body = batch.filter("line_number = 1"), batch.filter("line_number > 1")
    headers, files = stored("export_headers").unionByName(new_headers), new_headers.select("file_name")
    append_batch(new_headers, root, "export_headers", batch_id)
    append_batch(body.join(headers, "file_name", "left_anti"), root, "waiting_lines", batch_id)
    ready = body.unionByName(stored("waiting_lines").join(files, "file_name", "left_semi"))
    return headers.join(ready, "file_name", "left_semi").unionByName(ready.join(headers, "file_name", "left_semi"))


def stream_export_load(spark: SparkSession, source: StreamSource, root: str,
                       trigger: dict | None = None) -> DataFrame:
    """Load export lines into the raw table as their files land.

    A file's lines may land over several micro-batches, also before its header; they are loaded once
    the header is there. Accepted rows and quarantined lines are written per batch id, once.
    """
    lines = source.read(spark, LINE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_export_lines(_with_headers(batch, root, f"{batch_id:012d}"))
        append_batch(parsed.rows, root, "raw_transactions", f"{batch_id:012d}", sort_by=["transaction_time", "merch"])
        append_batch(parsed.quarantine, root, "raw_quarantine", f"{batch_id:012d}")
        batch.unpersist()

    _run(lines.writeStream.foreachBatch(process), f"{root}/_checkpoints/exports", trigger)
    loaded = read_appended(spark, root, "raw_transactions")
    return parse_export_lines(spark.createDataFrame([], LINE_SCHEMA)).rows if loaded is None else loaded
