"""Incremental merges of newly loaded transactions into marts.

Beside a mart, the tallies of its groups are kept (``cardrisk.operators.tallies``):
totals and the number of rows of each value, which add up, also to percentiles
and distinct counts. A load appends its raw rows and their tallies; the groups it
touches are then worked out anew from their tallies and appended to the mart as a
patch. The raw table is read only once, when the mart is first built.

Mart and tallies are stored as a snapshot with later batches on top. In the mart,
the newest row of a group counts; tallies add up. After every ``compact_after``
batches a new snapshot takes them in, so that reads do not grow with the number
of loads. Each step is committed on its own, and a rerun of a stopped merge goes
on from there. Merges into one mart must run one after the other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.operators import marts
from cardrisk.operators.flags import null_safe_semi_join
from cardrisk.operators.staging import stage_transactions
from cardrisk.operators.tallies import groups_from, merge_tallies, merge_values, tally
from cardrisk.plans.loads import RAW_TABLE, load_exports
from cardrisk.session import new_run_id, sent_if_small, tasks_for
from cardrisk.sources.tables import append_batch, committed_batches, latest_snapshot, publish_snapshot

VERSION = "_version"
COMPACT_AFTER = 20
#: Up to this number, the groups that a load touches are sent to every task: about 50 MB of names and ids.
MOST_SENT_GROUPS = 500_000


@dataclass(frozen=True)
class MergedMart:
    """A mart that loads can be merged into: its keys, the columns whose distinct values
    it counts, its amount percentiles, whether it shows values of a group's first row, and
    the function that makes its rows from the measures of its groups."""

    name: str
    keys: tuple[str, ...]
    distinct: tuple[str, ...]
    percentiles: dict[str, list[float]]
    first_row: bool
    rows: Callable[[DataFrame], DataFrame]

    def tally(self, raw: DataFrame) -> DataFrame:
        return tally(stage_transactions(raw), list(self.keys), list(self.distinct), self.first_row)

    def build(self, tallies: DataFrame) -> DataFrame:
        """The mart's rows from tallies that hold each value of a group once."""
        return self.rows(groups_from(tallies, list(self.keys), list(self.distinct), **self.percentiles))


DAILY_STATE = MergedMart("daily_state_metrics", ("transaction_date", "state"), ("customer_id", "merchant_name"),
                         {"pcts": marts.DAILY_PERCENTILES}, False, marts.daily_state_rows)
CUSTOMERS = MergedMart("customer_risk_profile", ("customer_id", "customer_full_name"), ("category", "merchant_name"),
                       {"p_all": [0.5]}, True, marts.customer_profile_rows)


def _run_id(folder: str) -> str:
    return folder.rsplit("/", 1)[1]


def _later_batches(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of the batches that the newest snapshot of ``name`` does not hold yet."""
    snapshot = _run_id(latest_snapshot(spark, root, name))
    return [f for f in committed_batches(spark, root, f"{name}_patches").values() if _run_id(f) > snapshot]


def _stored_tallies(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(latest_snapshot(spark, root, name), *_later_batches(spark, root, name))


def _merged_view(spark: SparkSession, root: str, mart: MergedMart) -> DataFrame:
    base = spark.read.parquet(latest_snapshot(spark, root, mart.name))
    patches = _later_batches(spark, root, mart.name)
    if not patches:
        return base
    layers = base.withColumn(VERSION, F.lit("")).unionByName(spark.read.parquet(*patches))
    # Per key the newest layer wins; a key has one row per layer that touched it.
    w = Window.partitionBy(*mart.keys).orderBy(F.col(VERSION).desc())
    return layers.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", VERSION)


def _key_range(touched: DataFrame, key: str) -> Column:
    """A filter for the values of ``key`` in ``touched`` that Parquet can push down to skip files."""
    r = touched.agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count_if(F.col(key).isNull()).alias("nulls")).first()
    within = F.lit(False) if r["first"] is None else F.col(key).between(F.lit(r["first"]), F.lit(r["last"]))
    return within | F.col(key).isNull() if r["nulls"] else within


def _touched_groups(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Stored tallies of the groups that occur in ``new``. Unless these are very many, the tallies stay where they are."""
    touched = sent_if_small(new.select(*keys).distinct(), MOST_SENT_GROUPS)
    return null_safe_semi_join(stored.filter(_key_range(touched, keys[0])), touched, keys)


def merge_into_mart(spark: SparkSession, base_raw: DataFrame, lines: DataFrame, root: str, mart: MergedMart,
                    compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Load export ``lines``, fold them into ``mart`` under ``root`` and return the merged mart.
    Batches that were loaded but not merged yet are folded in too.

    ``base_raw`` is the raw table from before the first merge; only that merge reads it."""
    keys, tallies = list(mart.keys), f"{mart.name}_tallies"

    def by_key(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(*keys)

    if latest_snapshot(spark, root, tallies) is None:
        publish_snapshot(mart.tally(base_raw), root, tallies)
    if latest_snapshot(spark, root, mart.name) is None:
        publish_snapshot(mart.build(spark.read.parquet(latest_snapshot(spark, root, tallies))), root, mart.name)
    load_exports(lines, root)
    merged = committed_batches(spark, root, f"{mart.name}_patches")
    # Usually one batch; more after a stop, or if loads ran without a merge.
    for batch_id, folder in committed_batches(spark, root, RAW_TABLE).items():
        if batch_id in merged:
            continue
        new, _ = append_batch(mart.tally(spark.read.parquet(folder)), root, f"{tallies}_patches", batch_id)
        stored = _stored_tallies(spark, root, tallies)
        touched = _touched_groups(stored, spark.read.parquet(new), keys)
        version = new_run_id()
        patch = mart.build(merge_values(touched, keys, list(mart.distinct), tasks_for(stored))).withColumn(VERSION, F.lit(version))
        append_batch(patch, root, f"{mart.name}_patches", batch_id, run_id=version)
    if len(_later_batches(spark, root, tallies)) >= compact_after:
        publish_snapshot(by_key(merge_tallies(_stored_tallies(spark, root, tallies), keys)), root, tallies)
    if len(_later_batches(spark, root, mart.name)) >= compact_after:
        publish_snapshot(_merged_view(spark, root, mart), root, mart.name)
    return _merged_view(spark, root, mart)


def merge_daily_state(spark: SparkSession, base_raw: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """daily_state_metrics over base and newly loaded rows, rewriting only touched date-state rows."""
    return merge_into_mart(spark, base_raw, lines, root, DAILY_STATE)


def merge_customer_profiles(spark: SparkSession, base_raw: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """customer_risk_profile over base and newly loaded rows, rewriting only touched customers."""
    return merge_into_mart(spark, base_raw, lines, root, CUSTOMERS)
