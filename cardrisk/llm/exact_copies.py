"""Find documents with equal texts by exchanging compressed fingerprints.

Texts stay where they are. Each sender (a share of the table's partitions) sorts the
fingerprints of its texts and sends every owner the fingerprints of the owner's range,
as Golomb codes of the gaps between them. The owner sees which fingerprints came more
than once and answers each sender with one bit per fingerprint. Only rows whose bit is
set are suspects: their texts are shuffled and compared in full.

Fingerprints and texts lie in a table bucketed by sender, so that reading the
fingerprints again and matching them with the answers moves nothing but the answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import ensure_checkpoint_dir, new_run_id, rows_with_keys

_BITS = 44  # of a fingerprint
_MOST_SENDERS = 100_000  # that Spark writes buckets for
_MESSAGE = "sender int, owner int, n long, first long, rice int, quotients binary, rests binary, repeated binary"


def compared_text(text: Column) -> Column:
    """What counts when texts are compared: all but blanks, tabs and line ends. Null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct numbers by the gaps after the first: the low ``rice`` bits of each gap as they are, the rest in unary."""
    gaps = np.diff(values)
    rice = max(0, int(np.log2(max(1.0, float(gaps.mean()))))) if len(gaps) else 0
    stops = np.cumsum((gaps >> rice) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, dtype=np.uint8)
    unary[stops] = 1
    low = (gaps[:, None] >> np.arange(rice)) & 1
    return rice, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(n: int, first: int, rice: int, quotients: bytes, rests: bytes) -> np.ndarray:
    """The ``n`` numbers from ``first`` on that ``golomb_encode`` coded."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))
    low = np.unpackbits(np.frombuffer(rests, dtype=np.uint8), count=(n - 1) * rice).reshape(n - 1, rice).astype(np.int64)
    gaps = ((np.diff(stops, prepend=-1) - 1) << rice) + (low << np.arange(rice)).sum(axis=1)
    return np.cumsum(np.concatenate([[first], gaps]))


def _send(owners: int):
    """A sender's messages: its distinct fingerprints by owner, and which of them it has more than once."""

    def send(rows: pa.Table) -> pa.Table:
        prints, counts = np.unique(rows["print"].to_numpy(), return_counts=True)
        owner = (prints * owners) >> _BITS
        out = []
        for o in np.unique(owner):
            mine = slice(*np.searchsorted(owner, [o, o + 1]))
            rice, quotients, rests = golomb_encode(prints[mine])
            out.append((rows["sender"][0].as_py(), int(o), mine.stop - mine.start, int(prints[mine][0]), rice, quotients, rests, np.packbits(counts[mine] > 1).tobytes()))
        return _table(out, ["sender", "owner", "n", "first", "rice", "quotients", "rests", "repeated"])

    return send


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"sender": pa.int32(), "owner": pa.int32(), "n": pa.int64(), "first": pa.int64(), "rice": pa.int32()}
    return pa.table({c: pa.array(v, kinds.get(c, pa.binary())) for c, v in zip(names, zip(*rows))})


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's answers: per message, the fingerprints that occur in more than one row of the whole table."""
    lists = [golomb_decode(**m) for m in messages.select(["n", "first", "rice", "quotients", "rests"]).to_pylist()]
    prints, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = prints[counts > 1]
    out = []
    for mine, sender, owner, own in zip(lists, *(messages[c].to_pylist() for c in ("sender", "owner", "repeated"))):
        bits = np.isin(mine, shared, assume_unique=True) | (np.unpackbits(np.frombuffer(own, dtype=np.uint8), count=len(mine)) > 0)
        out.append((sender, owner, np.packbits(bits).tobytes()))
    return _table(out, ["sender", "owner", "repeated"])


def _mark(owners: int):
    """A sender's rows with ``suspect``, read from the owners' answers."""

    def mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
        prints, place = np.unique(rows["print"].to_numpy(), return_inverse=True)
        owner = (prints * owners) >> _BITS
        suspect = np.zeros(len(prints), dtype=bool)
        for o, bits in zip(answers["owner"].to_pylist(), answers["repeated"].to_pylist()):
            start, stop = np.searchsorted(owner, [o, o + 1])
            suspect[start:stop] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=stop - start) > 0
        return rows.append_column("suspect", pa.array(suspect[place]))

    return mark


def _bucketed(spark: SparkSession, rows: DataFrame, buckets: int) -> DataFrame:
    """Write ``rows`` to the shared folder, bucketed by ``sender``, and read them back.

    The name in the catalog is only needed to write buckets and is given up at once; the files stay."""
    name = f"exchange_{new_run_id().replace('-', '_')}"
    rows.write.bucketBy(buckets, "sender").option("path", f"{ensure_checkpoint_dir(spark)}/{name}").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _compare(suspects: DataFrame) -> DataFrame:
    """The result's rows for suspects: those with the same ``text`` form a group, whatever their digests."""
    first = F.min(F.struct((-F.col("size")).alias("size"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    # Written, so that the join below shuffles both sides and can split a text that very many rows share.
    groups = suspects.groupBy("text_sha256", "text").agg(F.count(F.lit(1)).alias("group_size"), first.alias("first")).checkpoint()
    return suspects.join(groups, ["text_sha256", "text"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id`` (the row that stays for this
    text), ``group_size``, ``kept`` and ``text_sha256``, the digest of the compared text.

    Of equal texts the row with the most code points stays, then the one with the smallest ``doc_id``; a null id
    comes last. Of rows that are equal in all of this, exactly one stays. Null texts count as empty, and all empty
    texts are equal. Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    senders = min(_MOST_SENDERS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = compared_text(F.col("text"))
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("size"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    rows = rows.select("*", F.monotonically_increasing_id().alias("row"), F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - _BITS).alias("print"),
                       (F.spark_partition_id() % senders).alias("sender"))
    stored = _bucketed(spark, rows.withColumn("text_sha256", F.unhex("text_sha256")), senders)
    rows = stored.drop("text")

    messages = rows.select("sender", "print").groupBy("sender").applyInArrow(_send(senders), _MESSAGE)
    answers = messages.groupBy("owner").applyInArrow(_answer, "sender int, owner int, repeated binary")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", suspect boolean"
    marked = rows.groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(_mark(senders), schema).checkpoint()

    copies = _compare(rows_with_keys(stored, marked.filter("suspect"), "row"))
    single = marked.filter("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return single.union(copies).withColumn("text_sha256", F.lower(F.hex("text_sha256")))
