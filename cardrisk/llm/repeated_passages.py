"""Remove passages that occurred before, byte for byte, with suffix arrays built in parallel.

Places where long repeats can lie are found first. In every stretch of ``least``
bytes, the piece of fixed length with the smallest hash is its anchor; equal
stretches have equal anchors, so a repeat always shows as an anchor that occurs
twice. The bytes around an anchor hold every stretch it can stand for.

* Where all of those bytes occurred before, they are known to be repeated by
  their hash alone. This settles copies of whole texts.
* Where an anchor has different surroundings, which is at the ends of repeated
  passages, these go into an enhanced suffix array, whose interval tree gives
  all maximal repeats with all their occurrences. Arrays are small, as their
  memory is many times their text.
* An anchor with very many different surroundings, such as a common line, is not
  compared in one array. Each string of ``least`` bytes in them becomes an anchor
  without surroundings instead, so that its hash alone tells whether it occurred before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.suffixes import maximal_repeats
from cardrisk.llm.word_sets import mix
from cardrisk.session import ensure_checkpoint_dir

_PIECE = 1 << 18
_HELD = 1 << 19
_ARRAY_BYTES = 1 << 19
_MOST_AROUND = 2048  # different surroundings of one anchor in a suffix array
_BYTES, _OTHER_BYTES = np.random.default_rng(5).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_STEP = 0xD1342543DE82EF95


class Anchors:
    """Finds the anchors of texts. ``least``: shortest repeat that counts; anchors are two fifths of it long,
    or as long as it is if they are ``whole`` strings."""

    def __init__(self, least: int, whole: bool = False):
        self.least, self.k = least, least if whole else max(1, least * 2 // 5)
        self.side = least - self.k
        size = _PIECE + 4 * least + 1
        self.up, self.down = np.full((2, size), 1, dtype=np.uint64)
        self.up[1:], self.down[1:] = _STEP, pow(_STEP, -1, 1 << 64)
        self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)

    def find(self, data: np.ndarray) -> np.ndarray:
        """Columns: hash of the anchor, hash of its surroundings, start and end of the surroundings."""
        found, margin = [], 2 * self.least
        for at in range(0, len(data), _PIECE):
            low = max(0, at - margin)
            part = self._piece(data[low : at + _PIECE + margin])
            if len(part):
                place = part[:, 4] + np.uint64(low)
                part[:, 2:4] += np.uint64(low)
                found.append(part[(place >= at) & (place < at + _PIECE), :4])
        return np.concatenate(found) if found else np.zeros((0, 4), np.uint64)

    def _piece(self, data: np.ndarray) -> np.ndarray:
        n, k, width = len(data), self.k, self.side + 1
        if n < self.least:
            return np.zeros((0, 5), np.uint64)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self.up[:n], out=total[1:])
        h = (total[k:] - total[:-k]) * self.down[: n - k + 1]
        h ^= h >> np.uint64(32)
        smallest = _slide(h, width, np.minimum)
        edge = np.zeros(width - 1, dtype=np.uint64)
        chosen = np.flatnonzero(_slide(np.concatenate([edge, smallest, edge]), width, np.maximum) == h)
        start, end = np.maximum(chosen - self.side, 0), np.minimum(chosen + self.least, n)
        if not self.side:  # Anchor and surroundings are the same bytes, which a second hash tells apart more surely.
            np.cumsum(_OTHER_BYTES[data] * self.up[:n], out=total[1:])
        around = (total[end] - total[start]) * self.down[start]
        shape = ((chosen - start) * 4096 + (end - start)).astype(np.uint64)
        return np.column_stack([h[chosen], mix(around + mix(shape)), start.astype(np.uint64), end.astype(np.uint64), chosen.astype(np.uint64)])


def _slide(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x = best(x[:-size], x[size:])
        size *= 2
    return best(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document with overlapping and touching ones joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new_doc = np.concatenate([[True], doc[1:] != doc[:-1]])[: len(doc)]
    # Adding a step per document lets one running maximum serve them all.
    lift = np.cumsum(new_doc) * np.int64(1 << 40)
    reach = np.maximum.accumulate(end + lift)
    new = new_doc | np.concatenate([[True], (start + lift)[1:] > reach[:-1]])[: len(doc)]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(doc)) - 1
    return doc[at], start[at], (reach - lift)[last] if len(at) else end[:0]


def _settled(pieces: DataFrame, least: int, whole: bool = False) -> DataFrame:
    """(anchor, doc_id, start, end) from pieces of texts (doc_id, start, bytes), as ``_settle`` gives them.
    Within a batch, surroundings that occurred before are settled at once: they come as spans to remove, with a
    negative ``end``, so that no key is frequent when rows move to the task of their anchor."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(least, whole)
        held: list[np.ndarray] = []
        owner: list[int] = []

        def flush() -> pd.DataFrame:
            rows = np.concatenate(held)
            doc = np.repeat(np.array(owner, dtype=np.int64), [len(h) for h in held])
            anchor, around = rows[:, 0].view(np.int64), np.ascontiguousarray(rows[:, 1]).view(np.int64)
            start, end = rows[:, 2].astype(np.int64), rows[:, 3].astype(np.int64)
            order = np.lexsort((start, doc, around))
            keep = np.ones(len(order), dtype=bool)
            keep[order[1:]] = around[order[1:]] != around[order[:-1]]
            # A row that is there twice has the same place twice, which is no repeat of itself.
            first = order[np.maximum.accumulate(np.where(keep[order], np.arange(len(order)), 0))]
            again = np.zeros(len(order), dtype=bool)
            again[order] = (doc[order] != doc[first]) | (start[order] != start[first])
            d, s, e = _merged(doc[again], start[again], end[again])
            return pd.DataFrame({
                "anchor": np.concatenate([anchor[keep], mix((d + s).view(np.uint64)).view(np.int64)]),
                "around": np.concatenate([around[keep], np.zeros(len(d), np.int64)]),
                "doc_id": np.concatenate([doc[keep], d]), "start": np.concatenate([start[keep], s]),
                "end": np.concatenate([end[keep], -e])})

        size = 0
        for pdf in batches:
            for doc_id, start, data in zip(pdf["doc_id"], pdf["start"], pdf["bytes"]):
                found = anchors.find(np.frombuffer(data or b"", dtype=np.uint8))
                if len(found):
                    found[:, 2:4] += np.uint64(start)
                    held.append(found)
                    owner.append(doc_id)
                    size += len(found)
                if size > _HELD:
                    yield flush()
                    held, owner, size = [], [], 0
        if held:
            yield flush()

    rows = pieces.select("doc_id", "start", "bytes").mapInPandas(emit, "anchor long, around long, doc_id long, start long, end long")
    rows = rows.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "start")
    return rows.mapInPandas(_settle, "anchor long, doc_id long, start long, end long")


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by (anchor, around, doc_id, start): surroundings that occurred before become spans to
    remove (``anchor`` null); the first of each kind, if the anchor has several kinds, are handed on for comparison.
    The place of the first may come again, from equal rows, and is then passed over."""
    last_anchor = last_around = None
    last_place = np.zeros((1, 2), np.int64)  # doc_id and start of the last first
    waiting: pd.DataFrame | None = None  # the first of the last anchor, while no second kind has come
    for pdf in batches:
        ready = pdf["end"] < 0
        out = [pdf[ready].assign(anchor=None, end=-pdf["end"][ready])]
        pdf = pdf[~ready]
        if len(pdf):
            anchor, around = pdf["anchor"].to_numpy(), pdf["around"].to_numpy()
            new_anchor = np.concatenate([[anchor[0] != last_anchor], anchor[1:] != anchor[:-1]])
            first = new_anchor | np.concatenate([[around[0] != last_around], around[1:] != around[:-1]])
            places = np.concatenate([last_place, pdf[["doc_id", "start"]].to_numpy(np.int64)])
            first_places = places[np.maximum.accumulate(np.where(first, np.arange(1, len(places)), 0))]
            out.append(pdf[(places[1:] != first_places).any(axis=1)].assign(anchor=None))
            last_place = first_places[-1:]
            firsts, alone = pdf[first], new_anchor[first]
            if waiting is not None and len(firsts):
                if not alone[0]:
                    out.append(waiting)
                waiting = None
            if len(firsts):
                followed = np.append(~alone[1:], False)
                out.append(firsts[~alone | followed])
                if alone[-1]:
                    waiting = firsts.iloc[-1:]
            last_anchor, last_around = anchor[-1], around[-1]
        yield pd.concat([x[["anchor", "doc_id", "start", "end"]].astype({"anchor": "Int64"}) for x in out])


def _compare(least: int):
    """Repeats among the surroundings of equal anchors, from rows sorted by anchor."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["bytes"].map(len).to_numpy()
        data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
        group, place, length = maximal_repeats(data, lengths, least)
        if not len(group):
            return pd.DataFrame({"doc_id": [], "start": [], "end": []}, dtype="int64")
        owner = np.searchsorted(np.cumsum(lengths), place, side="right")
        doc = rows["doc_id"].to_numpy()[owner]
        start = rows["start"].to_numpy()[owner] + place - (np.cumsum(lengths) - lengths)[owner]
        age = np.unique(doc, return_inverse=True)[1] * np.int64(1 << 40) + start
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        oldest = np.repeat(np.minimum.reduceat(age, begins), np.diff(np.append(begins, len(age))))
        later = age > oldest
        d, s, e = _merged(doc[later], start[later], (start + length)[later])
        return pd.DataFrame({"doc_id": d, "start": s, "end": e})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for pdf in batches:
            if not len(pdf):
                continue
            pdf = pdf.drop_duplicates()  # from equal rows
            held.append(pdf)
            size += int(pdf["bytes"].map(len).sum())
            if size > _ARRAY_BYTES:
                # The last anchor may go on in the next batch.
                rows = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
                if cut:
                    yield from _in_parts(rows.iloc[:cut])
                held = [rows.iloc[cut:]]
                size = int(held[0]["bytes"].map(len).sum())
        if held:
            yield from _in_parts(pd.concat(held, ignore_index=True))

    def _in_parts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Arrays of about ``_ARRAY_BYTES``, never with a part of an anchor's rows only."""
        anchor = rows["anchor"].to_numpy()
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        part = np.cumsum(rows["bytes"].map(len).to_numpy())[new] // _ARRAY_BYTES
        cuts = new[np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))]
        for low, high in zip(cuts, np.append(cuts[1:], len(rows))):
            yield spans(rows.iloc[low:high])

    return run


def remove_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """(doc_id, text, kept, starts, ends): ``kept`` are the bytes of ``text`` (UTF-8) that are left.

    Removed is every byte inside a string of ``least`` bytes that also starts earlier, in a text
    with a smaller doc_id or earlier in the same text; occurrences may overlap. ``starts`` and
    ``ends`` are the maximal removed runs. Null and empty texts have no bytes. doc_id is a whole
    number that identifies a text: equal rows count as one text and get equal results. Texts
    without doc_id stay whole and are compared with nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = docs.filter(F.col("doc_id").isNotNull())
    settled = _settled(known.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("text").cast("binary").alias("bytes")), least).checkpoint()
    # Both joins below move the texts by doc_id, which Spark does once.
    open_ = settled.filter(F.col("anchor").isNotNull())
    frequent = open_.groupBy("anchor").count().filter(F.col("count") > _MOST_AROUND).select("anchor", F.lit(True).alias("frequent")).checkpoint()
    open_ = open_.join(F.broadcast(frequent), "anchor", "left")
    pieces = known.join(open_, "doc_id").select("anchor", "frequent", "doc_id", "start", F.substring(
        F.encode("text", "UTF-8"), (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")).alias("bytes"))
    compared = pieces.filter("frequent IS NULL").drop("frequent").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare(least), "doc_id long, start long, end long")
    spans = settled.filter(F.col("anchor").isNull()).select("doc_id", "start", "end").union(compared)
    if not frequent.isEmpty():
        strings = _settled(pieces.filter("frequent"), least, whole=True)
        spans = spans.union(strings.filter(F.col("anchor").isNull()).select("doc_id", "start", "end"))
    spans = spans.groupBy("doc_id").agg(F.collect_list("start").alias("s"), F.collect_list("end").alias("e"))

    @F.pandas_udf("kept binary, starts array<long>, ends array<long>")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            out = []
            for text, s, e in zip(texts, starts, ends):
                data = (text or "").encode("utf-8")
                if s is None or not len(s):
                    out.append((data, [], []))
                    continue
                _, s, e = _merged(np.zeros(len(s), np.int64), np.asarray(s), np.asarray(e))
                kept = b"".join(data[i:j] for i, j in zip(np.append(0, e), np.append(s, len(data))))
                out.append((kept, s, e))
            yield pd.DataFrame(out, columns=["kept", "starts", "ends"])

    whole = known.join(spans, "doc_id", "left").union(docs.filter(F.col("doc_id").isNull()).withColumns(
        {"s": F.lit(None).cast("array<long>"), "e": F.lit(None).cast("array<long>")}))
    return whole.withColumn("_cut", cut("text", "s", "e")).select("doc_id", "text", "_cut.kept", "_cut.starts", "_cut.ends")
