"""Row numbers and running totals over a whole table without moving it into one task.

``Window.orderBy`` with no partition sends every row to a single task. For
group tables whose size grows with the data (merchants, customers) the rows
are instead range-partitioned on the sort key and numbered inside each
partition; each row is then shifted by the sizes (and totals) of the
partitions before it. The offsets table has one row per partition, so its
broadcast has a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      running_sums: dict[str, str] | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` over the whole DataFrame.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be reproducible. ``running_sums`` maps an output column to a
    numeric input column; the output is the running total (as a double) of
    the input through each row in that order. Decimals are added up exactly.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    running_sums = running_sums or {}
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    # Materialize once so partition contents and ids are fixed for both uses below.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_tot_{o}") for o, src in running_sums.items()],
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in running_sums],
    )
    out = ranged.join(F.broadcast(offsets), "_pid")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    out = out.withColumn(name, (F.col("_off") + local_index + 1).cast("long"))
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    sums = {o: (F.coalesce(F.sum(src).over(inside), F.lit(0)) + F.col(f"_off_{o}")).cast("double") for o, src in running_sums.items()}
    return out.withColumns(sums).drop("_mid", "_pid", "_off", *[f"_off_{o}" for o in running_sums])


def small_row_number(order: list[Column], partition: list[str] | None = None) -> Column:
    """Row number for tables whose size is fixed by the domain (categories,
    states, weekday-hours): a plain window is the cheapest plan there."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return F.row_number().over(w).cast("long")


def whole_table_ranks(df: DataFrame, ranks: dict[str, list[Column]],
                      running_sums: dict[str, str] | None = None) -> DataFrame:
    """Add one row-number column per entry of ``ranks`` (name -> total order),
    and the ``running_sums`` (output -> numeric input, as doubles) in the
    order of the first rank. No order gathers the table in one task."""
    for i, (name, order) in enumerate(ranks.items()):
        df = global_row_number(df, order, name, running_sums=running_sums if i == 0 else None)
    return df
