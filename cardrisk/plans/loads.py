"""Loading export files into the raw transaction table, exactly once per line."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.exports import batch_id_of, parse_export_lines, split_judged
from cardrisk.sources.tables import append_batch, committed_batches, read_appended

log = logging.getLogger(__name__)

RAW_TABLE = "raw_transactions"
QUARANTINE_TABLE = "raw_quarantine"


@dataclass
class LoadReport:
    """What a load did; ``total_rows`` is the raw table's row count after it, with the base files."""

    batch_id: str
    rows_path: str
    quarantine_path: str
    appended: bool
    total_rows: int


def _not_loaded(lines: DataFrame, root: str, table: str) -> DataFrame:
    """``lines`` without those that earlier batches put into ``table``."""
    before = read_appended(lines.sparkSession, root, table)
    if before is None:
        return lines
    same_files = before.join(lines.select("file_name").distinct(), "file_name", "left_semi")
    return lines.join(same_files.select("file_name", "line_number"), ["file_name", "line_number"], "left_anti")


def load_exports(lines: DataFrame, root: str, batch_id: str | None = None, base_paths: Sequence[str] = ()) -> LoadReport:
    """Parse export lines and append the accepted rows to the raw table under
    ``root`` (range-partitioned and sorted by time and merchant for file
    skipping), and malformed lines to the quarantine table. Lines are known by
    file name and line number: a rerun after a stop, a load that repeats files of
    an earlier one, and a file that has grown all add only what is new.
    ``base_paths`` are files of the raw table from before the first load."""
    batch_id = batch_id or batch_id_of(lines)
    judged = parse_export_lines(lines).judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = split_judged(judged)
        rows_path, wrote_rows = append_batch(
            _not_loaded(parsed.rows, root, RAW_TABLE), root, RAW_TABLE, batch_id, sort_by=["transaction_time", "merch"]
        )
        q_path, _ = append_batch(_not_loaded(parsed.quarantine, root, QUARANTINE_TABLE), root, QUARANTINE_TABLE, batch_id)
    finally:
        judged.unpersist()
    total = raw_row_count(lines.sparkSession, base_paths, root)
    log.info("load %s: the raw table has %d rows", batch_id, total)
    return LoadReport(batch_id, rows_path, q_path, wrote_rows, total)


def raw_row_count(spark: SparkSession, base_paths: Sequence[str], root: str) -> int:
    """Total rows of the raw table: base files plus all committed batches. Only the files' footers are read."""
    tables = [[path] for path in base_paths] + [list(committed_batches(spark, root, RAW_TABLE).values())]
    return sum(spark.read.parquet(*paths).count() for paths in tables if paths)


def load_audit(lines: DataFrame, base_paths: list[str], root: str) -> DataFrame:
    """Load export lines and report, per file, how many were skipped (header, blank lines, repeated
    headers), loaded and set aside, with the raw table's row count after the load."""
    report = load_exports(lines, root, base_paths=base_paths)
    judged = parse_export_lines(lines).judged.select(
        "file_name", F.lit(0).alias("lines"), F.col("_reason").isNull().cast("int").alias("loaded"),
        F.col("_reason").isNotNull().cast("int").alias("malformed"))
    every = lines.select("file_name", F.lit(1).alias("lines"), F.lit(0).alias("loaded"), F.lit(0).alias("malformed"))
    found = every.unionByName(judged).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("lines", "loaded", "malformed")])
    return found.select(
        "file_name", (F.col("lines") - F.col("loaded") - F.col("malformed")).alias("skipped_lines"),
        F.col("loaded").alias("loaded_rows"), F.col("malformed").alias("malformed_lines"),
        F.lit(report.total_rows).cast("long").alias("total_rows"))


def loaded_rows(spark: SparkSession, report: LoadReport) -> DataFrame:
    """The rows that a load put into the raw table."""
    return spark.read.parquet(report.rows_path)


def quarantined_lines(spark: SparkSession, report: LoadReport) -> DataFrame:
    return spark.read.parquet(report.quarantine_path).select("file_name", "line_number", "line", F.col("reason"))
