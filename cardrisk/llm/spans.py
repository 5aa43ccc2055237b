"""Spans of pattern matches in texts, as column expressions.

Spark can replace or extract matches but not say where they are. So each match
is enclosed in a control character, the text is split there, and running sums of
the parts' lengths give the places. Every second part is a match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "\x01"
_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it.

    Array functions otherwise work out the columns that their lambdas use anew for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def parts(text: Column, pattern: str) -> Column:
    """``text`` cut at the matches of ``pattern``: other text, match, other text, and so on.

    The parts make up the text, except that U+0001 in it becomes U+0002. ``pattern``
    must match neither of the two, nor the empty string. Null gives null.
    """
    return F.split(F.regexp_replace(F.translate(text, _MARK, "\x02"), pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)


def running_sums(numbers: Column) -> Column:
    """Running totals of an array of longs, by blocks, so that long arrays are not copied at every step."""

    def simple(xs: Column) -> Column:
        first = F.array(F.lit(0).cast("long"))
        return F.aggregate(xs, first, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def cut(all_numbers: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_numbers) - 1) / _BLOCK).cast("int")),
                           lambda b: F.slice(all_numbers, b * _BLOCK + 1, F.lit(_BLOCK)))

    def added(blocks: Column) -> Column:
        before = simple(F.transform(blocks, lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda s, x: s + x)))
        inside = F.transform(blocks, lambda xs: F.slice(simple(xs), F.lit(2), F.size(xs)))
        return F.flatten(F.transform(F.arrays_zip(inside.alias("i"), before.alias("b")),
                                     lambda z: F.transform(F.coalesce(z["i"], F.array().cast("array<bigint>")), lambda x: x + z["b"])))

    return let(let(numbers, cut), added)


def match_spans(pieces: Column) -> Column:
    """Spans of the matches among ``pieces`` (made by ``parts``): an array of structs with
    ``start`` and ``end`` (code points from 0, end exclusive) and ``match``."""

    def placed(pieces: Column) -> Column:
        ends = running_sums(F.transform(pieces, lambda p: F.length(p).cast("long")))
        both = F.filter(F.transform(F.arrays_zip(pieces.alias("p"), ends.alias("e")), lambda z, i: F.struct(
            (z["e"] - F.length(z["p"])).alias("start"), z["e"].alias("end"), z["p"].alias("match"), (i % 2).alias("odd"))),
            lambda s: s["odd"] == 1)
        return F.transform(both, lambda s: F.struct(s["start"], s["end"], s["match"]))

    return let(pieces, placed)
