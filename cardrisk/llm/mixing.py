"""Mix document sources by weight schedules that change during training.

A source's weight is piecewise linear over the course of training. Its integral
gives the source's share of all words; the running integral is the source's
cumulative demand. Documents of a source stand in a fixed pseudo-random order,
and the word at which each begins is put through the inverse of that demand,
which gives the document's position in training (0 to 1). Sorting by position
interleaves the sources as the schedules ask.

Running totals use two levels: first per slice of a source's order, then within
each slice, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's order is cut into 2 ** _SLICE_BITS slices.
_SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_words(sources: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources`` (one row per source: source_size, weight).

    ``total_share`` of all words is divided by weight. No source gives more than
    ``max_repeats`` times its size; what exceeds that goes to the others by weight,
    until no source is above its limit.
    """
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    # With the sources in the order in which they fill up, words per weight are highest at the first that never does.
    return (sources.withColumn("_limit", F.col("source_size") * float(max_repeats))
            .withColumn("_level", rest / weights)
            .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("weight")))
            .drop("_limit", "_level"))


def _area(schedule: Column) -> Column:
    """Running integral of a schedule at each of its points, which are evenly spaced over 0 to 1."""
    steps = F.size(schedule) - 1
    return F.transform(F.sequence(F.lit(0), steps), lambda k: F.aggregate(
        F.sequence(F.lit(0), k), F.lit(0.0),
        lambda total, i: total + F.when(i > 0, (F.get(schedule, i) + F.get(schedule, i - 1)) / 2 / steps).otherwise(0.0)))


def _position(part: Column) -> Column:
    """Training progress at which a source has given ``part`` (0 to 1) of its words."""
    area, steps = F.col("_area"), F.size("schedule") - 1
    given = part * F.element_at(area, -1)
    phase = F.least(F.size(F.filter(area, lambda a: a <= given)) - 1, steps - 1)
    start, end = F.get("schedule", phase), F.get("schedule", phase + 1)
    left = F.greatest((given - F.get(area, phase)) * steps, F.lit(0.0))
    # Solves start * x + (end - start) * x^2 / 2 = left for the place x within the phase.
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * left, F.lit(0.0)))
    inside = F.when(start + root > 0, 2 * left / (start + root)).otherwise(0.0)
    return (phase + F.least(inside, F.lit(1.0))) / steps


def plan_mixture(docs: DataFrame, schedules: DataFrame, total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Say how much of each document the mix takes, and when.

    ``docs`` needs doc_id, text and source; ``schedules`` has a row per source with
    ``schedule``, an array of two or more weights above 0 at evenly spaced points. A source
    without a schedule gives nothing. Added columns: ``size`` (words), ``source_size``,
    ``target`` (words its source is to give), ``taken`` (words the mix takes of this
    document, repeats counted; a source's last document may be taken in part) and
    ``positions`` (one per repeat, empty if nothing is taken). Existing columns of these
    names are replaced. A null source is a source of its own; null and empty texts have size
    0 and are never taken. The order depends on the rows alone, so reruns agree.
    """
    added = ("size", "source_size", "target", "taken", "positions", "schedule")
    docs = docs.drop(*added)
    columns, needed = docs.columns, ["doc_id", "text", "source"]
    # Other columns travel in a struct, where their names clash with nothing.
    docs = docs.select(*needed, F.struct(F.lit(0).alias("doc_id"), *[c for c in columns if c not in needed]).alias("_others"))
    place = F.xxhash64(F.col("doc_id"), F.lit(29))
    sized = docs.withColumns({"size": word_count(F.col("text")), "_place": place,
                              "_slice": F.shiftright(place, 64 - _SLICE_BITS)})
    # The totals need no texts, so they come from a scan of their own and not from a wide shuffle.
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    along = Window.partitionBy("source").orderBy("_slice")
    slices = slices.withColumns({
        "_before": F.coalesce(F.sum("_words").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "source_size": F.sum("_words").over(Window.partitionBy("source"))})
    sources = slices.groupBy("source").agg(F.first("source_size").alias("source_size"))
    sources = sources.join(schedules.withColumnRenamed("source", "_named"), F.col("source").eqNullSafe(F.col("_named"))).drop("_named")
    sources = sources.withColumn("_area", _area(F.col("schedule"))).withColumn("weight", F.element_at("_area", -1))
    sources = share_words(sources, total_share, max_repeats).select(
        F.col("source").alias("_of"), "target", "schedule", "_area")
    offsets = slices.join(sources, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        F.col("source").alias("_of"), F.col("_slice").alias("_at"), "_before", "source_size",
        F.coalesce("target", F.lit(0.0)).alias("target"), "schedule", "_area")
    rows = sized.join(offsets, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")))
    inside = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_start", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    words = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + F.col("_start"))
    taken = F.aggregate(starts, F.lit(0).cast("long"),
                        lambda total, s: total + F.greatest(F.least(words - s, F.col("size")), F.lit(0).cast("long")))
    used = F.when(F.col("size") > 0, F.filter(starts, lambda s: s < words)).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumns({"taken": taken, "positions": F.transform(used, lambda s: _position(s / words))})
    return rows.select(*[F.col(c) if c in needed else F.col("_others")[c].alias(c) for c in columns], "size", "source_size", "target", "taken", "positions")


def in_training_order(planned: DataFrame) -> DataFrame:
    """One row per document and repeat, range-sorted by ``position``; documents that are not taken go."""
    return (planned.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position", "doc_id"))


def alternating_schedules(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Schedules for the distinct values of ``source``: in code point order, null last, their mean
    weights repeat ``weights``; every second source starts high and ends low, the others rise."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights))
    ramp = F.when(number % 2 == 0, F.array(F.lit(1.5), F.lit(1.0), F.lit(0.5))).otherwise(
        F.array(F.lit(0.5), F.lit(1.0), F.lit(1.5)))
    numbered = sources.select("source").distinct().withColumns({"_weight": weight, "_ramp": ramp})
    return numbered.select("source", F.transform("_ramp", lambda r: r * F.col("_weight")).alias("schedule"))
