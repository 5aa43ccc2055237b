"""Zone-free parsing of transaction times and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly "yyyy-MM-dd HH:mm" or "yyyy-MM-dd HH:mm:ss", ASCII digits, no blanks.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?\z"

# Weekday names used by the reports, Monday first (1) to Sunday (7).
DAY_NAMES = ["Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота", "Воскресенье"]


def parse_transaction_time(col: Column | str) -> Column:
    """Parse raw time text into a TIMESTAMP_NTZ, NULL when it does not parse.

    The text has no zone, so it is parsed as wall-clock time: a time inside a
    daylight-saving gap keeps its hour whatever the session time zone is.
    Invalid calendar dates, hours, minutes or seconds give NULL. One pattern
    match fixes the layout, so the fields are then cut out by position.
    """
    c = F.col(col) if isinstance(col, str) else col

    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    sec = F.when(F.length(c) == 19, field(18, 2)).otherwise(F.lit(0))
    minute = field(15, 2)
    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), minute, sec)
    return F.when(c.rlike(TIME_PATTERN) & (minute <= 59) & (sec <= 59), ts)


def weekday_monday_one(col: Column | str) -> Column:
    """Day of week with Monday 1 and Sunday 7."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c) + F.lit(1)


def day_name(col: Column | str) -> Column:
    """Weekday name for 1 to 7, NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, name in enumerate(DAY_NAMES, start=1):
        expr = F.when(c == i, F.lit(name)) if expr is None else expr.when(c == i, F.lit(name))
    return expr


def epoch_seconds(col: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, without any zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
