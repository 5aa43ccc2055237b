"""Reading the source tables and writing result tables safely.

Result tables are published as immutable snapshot folders
``<root>/<name>/<run_id>/``. A snapshot counts once Spark has committed it
(its ``_SUCCESS`` marker exists); readers take the newest committed one. A run
that stops part way leaves an uncommitted folder that readers ignore, so a
table is always replaced whole and never seen half written or doubled.

Appended tables (the raw table fed by loads) keep one folder per batch and
attempt, ``<root>/<name>/batch=<batch_id>/<run_id>/``. A batch that has a
committed attempt is skipped on a rerun, so each batch lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.schema import RAW_COLUMNS, RAW_SCHEMA, STATES_SCHEMA
from cardrisk.session import new_run_id

SUCCESS = "_SUCCESS"
#: Ids in hex take about half the space that Spark's default gives them.
COMPRESSION = "zstd"


def read_raw_transactions(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan raw transaction Parquet files with the fixed 18-column schema.

    Columns are bound by name and cast to the raw types, so files written with
    narrower integer types still read the same way.
    """
    df = spark.read.parquet(*paths)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Scan the state dimension (Parquet, or CSV with a header when the path ends in .csv)."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, schema=STATES_SCHEMA, enforceSchema=False)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STATES_SCHEMA.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def folders_below(spark: SparkSession, path: str, containing: str = "") -> list[str]:
    """Names of the folders directly below ``path``, sorted, without hidden ones."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(jpath)
        if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")) and containing in st.getPath().getName()
    )


def _committed(spark: SparkSession, path: str) -> bool:
    fs, _, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}")))


def publish_snapshot(df: DataFrame, root: str, name: str, run_id: str | None = None,
                     sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return its folder."""
    run_id = run_id or new_run_id()
    path = f"{root}/{name}/{run_id}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path


def committed_runs(spark: SparkSession, base: str) -> list[str]:
    """Folders of the committed runs below ``base``, oldest first."""
    return [f"{base}/{run}" for run in folders_below(spark, base) if _committed(spark, f"{base}/{run}")]


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed snapshot of table ``name``, or None."""
    base = f"{root}/{name}"
    for run in reversed(folders_below(spark, base)):
        if _committed(spark, f"{base}/{run}"):
            return f"{base}/{run}"
    return None


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed snapshot of table ``name``."""
    path = latest_snapshot(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed snapshot under {root}")
    return spark.read.parquet(path)


def _committed_attempt(spark: SparkSession, batch: str) -> str | None:
    """Folder of a batch's first committed attempt."""
    return next((f"{batch}/{run}" for run in folders_below(spark, batch) if _committed(spark, f"{batch}/{run}")), None)


def committed_batches(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Map batch id -> folder of its first committed attempt."""
    base = f"{root}/{name}"
    found = {batch[len("batch="):]: _committed_attempt(spark, f"{base}/{batch}") for batch in folders_below(spark, base, "batch=")}
    return {batch: folder for batch, folder in found.items() if folder}


def append_batch(df: DataFrame, root: str, name: str, batch_id: str,
                 sort_by: list[str] | None = None, run_id: str | None = None) -> tuple[str, bool]:
    """Append ``df`` to table ``name`` as batch ``batch_id``, once.

    Returns the batch folder and whether this call wrote it. ``sort_by``
    range-partitions and sorts the batch so that Parquet statistics let later
    scans skip files by those columns.
    """
    spark = df.sparkSession
    done = _committed_attempt(spark, f"{root}/{name}/batch={batch_id}")
    if done:
        return done, False
    path = f"{root}/{name}/batch={batch_id}/{run_id or new_run_id()}"
    out = df
    if sort_by:
        out = out.repartitionByRange(*[F.col(c).asc_nulls_last() for c in sort_by]).sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path, True


def read_appended(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """Union of the committed batches of an appended table, or None when empty."""
    folders = list(committed_batches(spark, root, name).values())
    if not folders:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders)


def raw_table(spark: SparkSession, base_paths: list[str], root: str | None = None,
              name: str = "raw_transactions") -> DataFrame:
    """The raw transaction table: base Parquet paths plus every appended batch."""
    df = read_raw_transactions(spark, *base_paths) if base_paths else None
    if root is not None:
        extra = read_appended(spark, root, name, schema=RAW_SCHEMA)
        if extra is not None:
            extra = extra.select(*RAW_COLUMNS)
            df = extra if df is None else df.unionByName(extra)
    if df is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return df
