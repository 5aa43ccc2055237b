"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system message and then user and
assistant in turn. A message can be kept, given the other role, or deleted, and an
empty message can be put in anywhere. What can be derived for a conversation are items:
"the first j messages are settled and the last role is q". Knuth's generalisation of
Dijkstra's search keeps them in an agenda and always settles the item that is cheapest,
until the whole conversation is settled. Every edit makes the key (cost, messages
settled, edits) larger, so the first derivation that leaves the agenda for an item is its best.

Long conversations are cut into blocks. Each block is derived for every role that may come
before it, on its own; the blocks' items then combine in the same way. No task needs
all messages of a conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.session import ensure_checkpoint_dir

_BLANKS = " \t\n\x0b\x0c\r"
_NO_TURN = -(2**63)
#: The last role: none yet, system, user or assistant. A conversation may end with none or assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NONE, _ASSISTANT)
_FOLLOWS = {(_NONE, "s"): _SYSTEM, (_NONE, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_LEGAL_PAIRS = ("su", "ua", "au")
_TABLE = "array<struct<start:int,end:int,cost:long,audit:string>>"
_MESSAGES = "array<struct<role:string,text:string,fault:string>>"


def _given(last: int) -> int:
    """The role that an edit gives to the message after ``last``."""
    return _ASSISTANT if last == _USER else _USER


def derive(messages: Sequence[tuple[str, str]], start: int = _NONE, ends: Iterable[int] = ()) -> dict[int, tuple[int, str]]:
    """Last role -> (cost, edits) of the cheapest repairs of ``messages`` (role, fault) after the role ``start``.

    Edits are K, R, D and I for keep, other role, delete and insert; at equal cost the smallest text of edits
    counts. With ``ends`` only the best repair that ends with one of them is worked out.
    """
    agenda, settled, found = [(0, 0, "", start)], set(), {}
    while agenda:
        cost, j, edits, last = heapq.heappop(agenda)
        if (j, last) in settled:
            continue
        settled.add((j, last))
        if j == len(messages) and (not ends or last in ends):
            found[last] = (cost, edits)
            if ends:
                break
        heapq.heappush(agenda, (cost + 2, j, edits + "I", _given(last)))
        if j < len(messages):
            role, fault = messages[j]
            heapq.heappush(agenda, (cost + 3, j + 1, edits + "D", last))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(agenda, (cost + 2, j + 1, edits + "R", _given(last)))
                if (last, role[:1]) in _FOLLOWS:
                    heapq.heappush(agenda, (cost, j + 1, edits + "K", _FOLLOWS[last, role[:1]]))
    return found


def apply_edits(messages: Iterable[tuple[str, str]], edits: str, last: int = _NONE) -> Iterator[tuple[str, str]]:
    """The repaired messages (role, text)."""
    rest = iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = _FOLLOWS[last, role[:1]] if edit == "K" else _given(last)
        yield (role if edit == "K" else "assistant" if last == _ASSISTANT else "user"), text


def _fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip(_BLANKS)[-1:]
    return "blank" if not end else "duplicate" if repeated else None if end in ".!?" else "truncated"


def _cut(size: int):
    """A function that cuts sorted messages into blocks of one conversation, each with its table of repairs."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33

        def block(conv, rows: list, starts: Iterable[int], ends: Iterable[int]) -> pa.RecordBatch:
            nonlocal place
            place += 1
            known = [(r["role"], r["fault"]) for r in rows]
            table = [{"start": s, "end": e, "cost": c, "audit": a} for s in starts for e, (c, a) in derive(known, s, ends).items()]
            return pa.RecordBatch.from_pylist([{"conv_id": conv, "place": place, "messages": rows, "repairs": table}], schema)

        # Whether a conversation began in an earlier partition is open for the first one here, and so is the end of the last one.
        rows, before, starts, schema = [], None, range(4), None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()),
                                          ("messages", pa.list_(pa.struct([(n, pa.string()) for n in ("role", "text", "fault")]))),
                                          ("repairs", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))])
            for now in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "first"))):
                new = before is not None and now[0] != before[0]
                if rows and (new or len(rows) == size):
                    yield block(before[0], rows, starts, _ENDS if new else ())
                    rows, starts = [], (_NONE,) if new else range(4)
                rows.append({"role": now[2], "text": now[3], "fault": _fault(now[3], now == before or now[1] > now[4])})
                before = now
        if rows:
            yield block(before[0], rows, starts, ())

    return blocks


def _joined_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block the repair that is part of the conversation's best one, and whether the roles at its start clash."""
    for batch in batches:
        out = []
        for conv, blocks in zip(batch.column("conv_id").to_pylist(), batch.column("blocks").to_pylist()):
            best, role = {_NONE: (0, "", ())}, None  # last role -> cost, edits, and the repairs chosen so far
            for b in blocks:
                reached = {}
                for r in b["repairs"]:
                    if r["start"] in best:
                        cost, edits, chosen = best[r["start"]]
                        new = (cost + r["cost"], edits + r["audit"], (chosen, r))
                        reached[r["end"]] = min(reached.get(r["end"], new), new, key=lambda x: x[:2])
                best, b["clash"] = reached, int(role is not None and role + b["first"] not in _LEGAL_PAIRS)
                role = b["last"]
            chosen = min((best[e] for e in _ENDS if e in best), key=lambda x: x[:2])[2]
            for b in reversed(blocks):
                chosen, r = chosen
                out.append({"conv_id": conv, "place": b["place"], "clash": b["clash"], "start": r["start"], "cost": r["cost"], "audit": r["audit"]})
        if out:
            yield pa.RecordBatch.from_pylist(out, pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("clash", pa.int32()),
                                                             ("start", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))


def repair_blocks(rows: DataFrame, block: int = 256) -> DataFrame:
    """Repaired conversations, in blocks: ``conv_id``, ``place`` (order of the blocks), ``cost``, ``audit`` (edits),
    ``repaired`` (array of role and text), and the numbers of ``blank``, ``duplicate``, ``truncated`` messages and of
    ``illegal`` pairs of roles before the repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A conversation is ordered by turn,
    null first, then by role and text. Null roles and texts count as a blank. A null ``conv_id`` is an id like any other.
    Conversations longer than ``block`` messages are cut.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    rows = rows.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(_NO_TURN)).alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # When a message was first said; written, so that a message that is repeated very often can be split in the join.
    said = rows.groupBy("conv_id", "role", "text").agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    said = said.select(F.col("conv_id").alias("said_in"), F.col("role").alias("said_by"), F.col("text").alias("said"), "first").checkpoint()
    same = F.col("conv_id").eqNullSafe(F.col("said_in")) & (F.col("role") == F.col("said_by")) & (F.col("text") == F.col("said"))
    marked = rows.join(said, same, "left").select("conv_id", "turn", "role", "text", F.coalesce("first", "turn").alias("first"))
    order = ["conv_id", "turn", "role", "text"]
    blocks = marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _cut(block), f"conv_id {conv_type}, place long, messages {_MESSAGES}, repairs {_TABLE}").checkpoint()

    def initial(at: int) -> Column:
        return F.substring(F.element_at("messages", at)["role"], 1, 1)

    tables = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", initial(1).alias("first"), initial(-1).alias("last"), "repairs"))).alias("blocks"))
    chosen = tables.mapInArrow(_joined_blocks, f"conv_id {conv_type}, place long, clash int, start int, cost long, audit string").drop("conv_id")

    @F.udf("array<struct<role:string,text:string>>", useArrow=True)
    def repaired(messages, audit, start):
        return list(apply_edits([(m["role"], m["text"]) for m in messages], audit, start))

    def count(fault: str) -> Column:
        return F.size(F.filter("messages", lambda m: m["fault"] == fault)).cast("long").alias(fault)

    initials = F.transform("messages", lambda m: F.substring(m["role"], 1, 1))
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.size("messages") - 1), F.slice(initials, F.lit(2), F.size("messages") - 1), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin(*_LEGAL_PAIRS))) + F.col("clash")
    return blocks.join(chosen, "place").select("conv_id", "place", "cost", "audit", repaired("messages", "audit", "start").alias("repaired"),
                                               count("blank"), count("duplicate"), count("truncated"), illegal.cast("long").alias("illegal"))


def repair_report(rows: DataFrame, conversations: DataFrame, block: int = 256) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults found in ``rows``, cost and edits of the cheapest repair,
    and a digest of the repaired conversation.

    ``gaps`` are turns missing between the first and the last. A conversation without rows has zeros, no edits
    and the digest of an empty text."""
    def text_of(column: Column) -> Column:
        return F.array_sort(F.collect_list(F.struct("place", column.alias("x"))))["x"]

    faults = ["blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    repaired = repair_blocks(rows, block).groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in faults], F.array_join(text_of(F.col("audit")), "").alias("audit"),
        F.sha2(F.array_join(F.flatten(text_of(lines)), "\n"), 256).alias("repaired_sha256"))
    gaps = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    out = conversations.select("conv_id").distinct()
    for part in (gaps, repaired):
        part = part.withColumnRenamed("conv_id", "_conv")
        out = out.join(part, out["conv_id"].eqNullSafe(part["_conv"]), "left").drop("_conv")
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["gaps", *faults]],
                      F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
