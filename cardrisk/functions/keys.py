"""Surrogate keys: hex MD5 of fields joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a surrogate key.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def amount_text(col: Column | str) -> Column:
    """An amount as its shortest decimal text: no exponent, no trailing '.0'.

    100.0 gives '100', 1.0E7 gives '10000000', 43.5 gives '43.5'.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("double").cast("string")
    # Very large and very small doubles print as digits and an exponent; the point moves by that exponent.
    sign = F.regexp_extract(text, "^(-?)", 1)
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$", ""), r"[-.]", "")
    point = F.lit(1) + F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.rpad(digits, F.greatest(point, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(large, F.lit(1), point), F.lit("."), F.substring(large, point + 1, F.length(large)))
    moved = F.concat(sign, F.when(point > 0, large).otherwise(small))
    plain = F.when(text.contains("E"), moved).otherwise(text)
    return F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the fields as text, joined by '-', NULLs as a marker."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
