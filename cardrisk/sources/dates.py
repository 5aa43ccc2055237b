"""A table stored by date, so that merges and date-bounded reports list and read only the dates they need.

Every write puts whole dates into a folder of its own, ``<root>/<name>/<run_id>/<date column>=<date>/``, with
rows without a date in a partition of their own. For each date, readers take the newest
committed write that has it. So a rerun replaces the dates it writes, and a write that
stopped part way counts for nothing; rows are never doubled or missing.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import parse_transaction_time
from cardrisk.session import new_run_id
from cardrisk.sources.tables import committed_runs, folders_below

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def with_transaction_date(raw: DataFrame) -> DataFrame:
    """Add ``transaction_date``; null if the time is missing or does not parse."""
    return raw.withColumn("transaction_date", parse_transaction_time("transaction_time").cast("date"))


def write_dates(df: DataFrame, root: str, name: str, date_column: str = "transaction_date", run_id: str | None = None) -> str:
    """Write the rows of ``df``, replacing all dates that occur in it; return the folder.

    Rows are dealt out by date first, in parts of a good file size, so that each date has few files."""
    path = f"{root}/{name}/{run_id or new_run_id()}"
    df.hint("rebalance", date_column).write.mode("errorifexists").partitionBy(date_column).parquet(path)
    return path


def read_dates(spark: SparkSession, root: str, name: str, schema: str | None = None, first: date | None = None, last: date | None = None,
               date_column: str = "transaction_date") -> DataFrame:
    """Rows from ``first`` to ``last``, both included; with either bound, rows without a date are left out.

    Only the folders of these dates are read. ``schema`` is that of the other columns, for a table that may be empty."""
    chosen: dict[str, list[str]] = {}
    seen: set[str] = set()
    for run in reversed(committed_runs(spark, f"{root}/{name}")):
        for folder in folders_below(spark, run, "="):
            day = folder.partition("=")[2]
            bounded = first is not None or last is not None
            wanted = not bounded or (day != NO_DATE and (first is None or day >= first.isoformat()) and (last is None or day <= last.isoformat()))
            if day not in seen and wanted:
                chosen.setdefault(run, []).append(f"{run}/{folder}")
            seen.add(day)
    # The type of the column is stated, as a folder of rows without a date does not tell it.
    reader = spark.read.schema(f"{schema}, {date_column} date") if schema else spark.read
    parts = [reader.option("basePath", run).parquet(*folders).withColumn(date_column, F.col(date_column).cast("date")) for run, folders in chosen.items()]
    if not parts:
        if schema is None:
            raise FileNotFoundError(f"table {name!r} has no rows for these dates under {root}")
        return spark.createDataFrame([], f"{schema}, {date_column} date")
    return reduce(DataFrame.unionByName, parts)
