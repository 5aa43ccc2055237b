"""Find benchmark passages in training texts, also where words were changed.

Fixed masks lay over every stretch of words and ignore some places, so that a
changed word at an ignored place leaves the hash as it is. Hashes of training
and benchmark texts are joined; around each hit the two texts are laid side by
side and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that each mask looks at. Whichever two of 13 words in a row are changed, one of the masks
#: lies somewhere among the 13 without looking at either.
MASKS = ((0, 1, 2, 3, 5, 6, 7, 8), (0, 1, 2, 4, 5, 6, 8, 9), (0, 1, 3, 6, 7, 8, 9, 10), (0, 1, 2, 3, 4, 6, 10, 11), (0, 1, 4, 5, 6, 7, 8, 10))
#: The same for items of 10 to 12 words with two changes and of 9 words with one. They look at fewer words, so hit more often by chance.
SHORT_MASKS = ((0, 1, 2, 5, 6, 7), (0, 1, 3, 5, 6, 8), (0, 1, 4, 5, 6, 9), (0, 2, 3, 5, 7, 8), (0, 2, 4, 5, 7, 9), (0, 3, 4, 5, 8, 9))
_NOT_WORD = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """64-bit hashes of the lower-case words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), _NOT_WORD, " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def _hashes(df: DataFrame, masks: tuple[tuple[int, ...], ...], keep: list[str], serves: list[Column] | None = None) -> DataFrame:
    """A row per stretch and mask: ``keep``, ``at`` (number of its first word) and ``seed``.
    ``serves`` says for each mask which rows it is for; without it, all are for every row."""
    least = min(m[-1] for m in masks)
    rows = df.filter(F.size("_words") > least).select(
        *keep, "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - 1 - least)).alias("at"))
    # Past the end, get() gives null, which the hash skips: only full stretches count.
    seeds = [F.when((F.col("at") + m[-1] < F.size("_words")) & (serves[i] if serves else F.lit(True)),
                    F.xxhash64(F.lit(i), *[F.get("_words", F.col("at") + o) for o in m]))
             for i, m in enumerate(masks)]
    return rows.select(*keep, "at", F.explode(F.array(*seeds)).alias("seed")).filter(F.col("seed").isNotNull())


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, masks: tuple[tuple[int, ...], ...] = MASKS,
                       window: int = 13, least_equal: float = 0.8, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Benchmark items (item_id, text) that occur in ``docs`` (doc_id, text).

    An item counts as found if, laid beside the text, some ``window`` words in a row (or the
    whole item, if shorter) agree in at least ``least_equal`` of their places. Items with fewer
    words than the shortest of ``masks`` must occur word for word. Null and empty texts match
    nothing. The given ``masks`` find every such place for a ``window`` of 13 and 0.8; other
    values need masks of their own.
    Returns one row per doc_id and item_id with ``start`` (number of the text's word beside the
    item's first, negative if that lies before the text) and ``equal_words``. Up to
    ``broadcast_rows`` benchmark hashes are sent to every task; more are joined by a shuffle.
    """
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", _words(F.col("text")).alias("_words"))
    items = items.filter(F.get("_words", F.lit(0)) != F.xxhash64(F.lit("")))
    shortest = min(m[-1] for m in masks) + 1
    size, full = F.size("_words"), max(window, shortest)
    lengths = [r[0] for r in items.select(size.alias("n")).filter(F.col("n") < full).distinct().orderBy("n").collect()]
    serves = [size >= full] * len(masks)
    if any(n >= shortest for n in lengths):
        masks, serves = masks + SHORT_MASKS, serves + [(size >= shortest) & (size < full)] * len(SHORT_MASKS)
    # Lengths below the shortest mask, of which there are few, get a mask of their own.
    short = [n for n in lengths if n < shortest]
    masks, serves = masks + tuple(tuple(range(n)) for n in short), serves + [size == n for n in short]
    seeds = _hashes(items, masks, ["item_id"], serves).select("seed", "item_id", F.col("at").alias("item_at"))
    known = seeds.select("seed").distinct()
    small = seeds.count() <= broadcast_rows
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text", _words(F.col("text")).alias("_words"))
    stretches = _hashes(texts.select("doc_id", "_words"), masks, ["doc_id"])
    hits = stretches.join(F.broadcast(known) if small else known, "seed")
    # The items of a seed are looked up for hits only. A diagonal is one way to lay an item beside a text.
    diagonals = hits.join(F.broadcast(seeds) if small else seeds, "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct()
    sides = diagonals.join(texts.select("doc_id", "_words"), "doc_id").join(
        items.withColumnRenamed("_words", "_item"), "item_id")
    equal = F.transform("_item", lambda w, i: F.when(
        F.coalesce(F.when(F.col("start") + i >= 0, F.get("_words", F.col("start") + i)), F.lit(0)) == w, 1).otherwise(0))
    length = F.least(F.size("_item"), F.lit(window))
    sides = sides.select("doc_id", "item_id", "start", equal.alias("_equal"), length.alias("_length"))
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.size("_equal") - F.col("_length")), lambda i: F.aggregate(
        F.slice("_equal", i + 1, F.col("_length")), F.lit(0), lambda s, x: s + x)))
    found = sides.filter(best >= F.col("_length") * least_equal).select("doc_id", "item_id", F.struct(
        F.aggregate("_equal", F.lit(0), lambda s, x: s + x).alias("equal_words"), (-F.col("start")).alias("before")).alias("_best"))
    found = found.groupBy("doc_id", "item_id").agg(F.max("_best").alias("_best"))
    return found.select("doc_id", "item_id", (-F.col("_best.before")).alias("start"), F.col("_best.equal_words").alias("equal_words"))
