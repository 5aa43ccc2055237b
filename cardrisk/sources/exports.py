"""Loading comma-separated export files that arrive as lines of text.

Input: one row per physical line, (file_name, line_number, line). Each
file's line 1 is its header; fields are bound to raw columns by header name,
so files may order or omit columns freely. Parsing runs on executors with
Spark's regular-expression functions; the only join attaches each file's
header (one row per file) to its lines.

Rules: a leading byte-order mark of the file and one trailing carriage
return per line are dropped; blank lines and later copies of the header are
skipped. A line is malformed when its field count differs from the header's,
a quote is not closed, or a numeric field is neither empty nor a number of
its type; malformed lines are set aside with a reason. Empty fields are NULL;
other text is kept byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.schema import RAW_COLUMNS, RAW_SCHEMA

#: Headers of up to this many files are sent to every task, about 50 MB.
_MOST_SENT_HEADERS = 100_000

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?:[^",][^,]*+)?'
_FIELD = rf"(?:{_QUOTED}|{_UNQUOTED})"
# A whole line of well-formed fields.
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# One field per match, each preceded by a comma (the line is read with a
# comma in front, so no match is ever empty).
FIELD_PATTERN = rf",({_QUOTED}|[^,]*+)"

DOUBLE_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"

_LINES = 100_000  # of a file in one block

LINE_SCHEMA = "file_name string, line_number bigint, line string"
QUARANTINE_SCHEMA = "file_name string, line_number bigint, line string, reason string"


@dataclass
class ParsedExports:
    """Accepted rows (file_name, line_number and the 18 raw columns) and
    quarantined lines (file_name, line_number, line, reason); both are
    projections of ``judged``, every parsed line with its reason (NULL when
    accepted), which a caller writing both may persist to parse once."""

    rows: DataFrame
    quarantine: DataFrame
    judged: DataFrame


def _fields(line: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))

    def unquote(x: Column) -> Column:
        inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x)), r'"\z', "")
        v = F.when(x.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(x)
        return F.when(v == "", F.lit(None).cast("string")).otherwise(v)

    return F.transform(raw, unquote)


def parse_export_lines(lines: DataFrame) -> ParsedExports:
    """Split export lines into typed raw rows and quarantined lines."""
    cleaned = lines.select(
        "file_name",
        F.col("line_number").cast("long").alias("line_number"),
        F.col("line"),
        F.regexp_replace(
            F.when(F.col("line_number") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line")),
            r"\r\z",
            "",
        ).alias("_text"),
    )
    # Per file, once: the header text, its field count and where each raw
    # column sits in it (0 when absent).
    header_names = _fields(F.col("_text"))
    headers = cleaned.filter(F.col("line_number") == 1).select(
        F.col("file_name").alias("_hfile"),
        F.col("_text").alias("_header"),
        F.size(header_names).alias("_nnames"),
        *[F.array_position(header_names, F.lit(c)).cast("int").alias(f"_p_{c}") for c in RAW_COLUMNS],
    )
    # Split fields before the header join: the join keeps Catalyst from
    # inlining the field extraction into each of the 18 bound columns.
    body = cleaned.filter((F.col("line_number") > 1) & (F.trim(F.col("_text")) != "")).select(
        "file_name", "line_number", "line", "_text",
        F.col("_text").rlike(LINE_PATTERN).alias("_well"),
        _fields(F.col("_text")).alias("_vals"),
    )
    # Lines stay where they are, unless there are very many files.
    if headers.count() <= _MOST_SENT_HEADERS:
        headers = F.broadcast(headers)
    body = body.join(headers, body["file_name"] == headers["_hfile"], "left").drop("_hfile")
    body = body.filter(F.col("_header").isNull() | (F.col("_text") != F.col("_header")))

    def bound(name: str) -> Column:
        pos = F.col(f"_p_{name}")
        return F.when(pos > 0, F.try_element_at(F.col("_vals"), F.greatest(pos, F.lit(1))))

    typed = body.select(
        "file_name", "line_number", "line", "_header", "_well",
        F.size("_vals").alias("_nvals"), "_nnames",
        *[bound(c).alias(f"_s_{c}") for c in RAW_COLUMNS],
    )
    checks = []
    for f in RAW_SCHEMA.fields:
        s = F.col(f"_s_{f.name}")
        type_name = f.dataType.simpleString()
        if type_name == "double":
            ok = s.rlike(DOUBLE_PATTERN) & s.try_cast("double").isNotNull()
        elif type_name in ("bigint", "int"):
            ok = s.rlike(INTEGER_PATTERN) & s.try_cast(type_name).isNotNull()
        else:
            continue
        checks.append(F.when(s.isNotNull() & ~ok, F.lit(f"bad_{f.name}")))
    reason = (
        F.when(F.col("_header").isNull(), F.lit("no_header"))
        .when(~F.col("_well"), F.lit("unclosed_quote"))
        .when(F.col("_nvals") != F.col("_nnames"), F.lit("field_count"))
        .otherwise(F.coalesce(*checks))
    )
    judged = typed.withColumn("_reason", reason)
    return split_judged(judged)


def split_judged(judged: DataFrame) -> ParsedExports:
    rows = judged.filter(F.col("_reason").isNull()).select(
        "file_name", "line_number",
        *[F.col(f"_s_{f.name}").cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields],
    )
    quarantine = judged.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_number", "line", F.col("_reason").alias("reason")
    )
    return ParsedExports(rows, quarantine, judged)


def batch_id_of(lines: DataFrame) -> str:
    """A deterministic id for a set of export lines: their count and an
    order-independent hash of their places (one small aggregation)."""
    place = F.xxhash64("file_name", F.col("line_number").cast("long"))
    r = lines.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(place).alias("h")).first()
    h = (r["h"] or 0) & 0xFFFFFFFFFFFFFFFF
    return f"{r['n']}-{h:016x}"


def read_export_files(spark, path: str) -> DataFrame:
    """Read comma-separated export files into numbered lines
    (file_name, line_number, line) for ``parse_export_lines``.

    A large file is read in blocks by many tasks. A line's number is its place in its block plus
    the lines of the blocks before it, which are counted first. A byte-order mark at the start of
    a file is dropped; carriage returns stay for the parser to drop. A final line feed does not make an extra line.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(F.broadcast(blocks), ["file_name", "_block"]).select("file_name", (F.col("_at") + F.col("_shift")).alias("line_number"), "line")


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Join lines of a quoted field that runs over several lines; ``line_number`` is then the first line of the record.

    A record starts where the file has an even number of quotes so far. Quotes are counted per block of
    lines first, so no task needs a whole file. A quote that is never closed makes the rest of its file one malformed record."""
    keys, block = ["file_name"], F.floor(F.col("line_number") / _LINES)
    counted = lines.select("file_name", F.col("line_number").cast("long").alias("line_number"), "line", block.alias("_block"),
                           (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("_quotes"))
    blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "_block").orderBy("line_number")
    earlier = counted.groupBy(*keys, "_block").agg(F.sum("_quotes").alias("_n")).select(*keys, "_block", F.coalesce(F.sum("_n").over(blocks), F.lit(0)).alias("_before"))
    so_far = F.col("_before") + F.coalesce(F.sum("_quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = counted.join(earlier, [*keys, "_block"]).withColumn("_start", F.when(so_far % 2 == 0, F.col("line_number")))
    # The record that a block's first lines belong to may have started in an earlier block.
    last = marked.groupBy(*keys, "_block").agg(F.max("_start").alias("_last")).select(*keys, "_block", F.max("_last").over(blocks).alias("_open"))
    marked = marked.withColumn("_start", F.max("_start").over(inside)).join(last, [*keys, "_block"])
    parts = marked.groupBy(*keys, F.coalesce("_start", "_open").alias("line_number")).agg(F.array_sort(F.collect_list(F.struct(F.col("line_number").alias("n"), "line"))).alias("_lines"))
    return parts.select(*keys, "line_number", F.array_join(F.col("_lines.line"), "\n").alias("line"))


def read_transaction_csv(spark, path: str) -> DataFrame:
    """Raw transactions from comma-separated files with a header line:
    fields bound by header name, typed, malformed lines dropped (use
    ``parse_export_lines`` on ``read_export_files`` to keep them aside)."""
    return parse_export_lines(read_export_files(spark, path)).rows.select(*RAW_COLUMNS)
