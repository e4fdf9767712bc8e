"""Timestamp and file-day parsing.

Log times are zone-less ``yyyy-MM-dd HH:mm:ss`` text on a 24-hour clock.
Parsing builds a ``TIMESTAMP_NTZ`` from the digits, so the result never depends
on the session time zone, and rejects out-of-range fields instead of rolling
them over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FILE_DAY = r"^access_([0-9]{8})\.log\z"


def parse_log_timestamp(ts_text: Column) -> Column:
    """The first 19 characters as a valid ``yyyy-MM-dd HH:mm:ss``, else NULL.

    Characters after the 19th (such as a fraction) are ignored.
    """
    head = F.substring(ts_text, 1, 19)

    def part(pos: int, n: int) -> Column:
        return F.substring(head, pos, n).cast("int")

    valid = head.rlike(_TS_SHAPE) & (part(18, 2) < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def file_day(source_file: Column) -> Column:
    """The date ``YYYYMMDD`` in a file name ``access_YYYYMMDD.log``, else NULL."""
    digits = F.regexp_extract(source_file, _FILE_DAY, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
