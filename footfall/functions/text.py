"""String helpers with the exact semantics the log and name formats need.

Spark's ``split`` keeps trailing empty fields and its ``trim`` removes only
spaces, while the log format drops trailing separators and trims every control
character up to U+0020.  These helpers state those rules once, as JVM-side
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a trim: everything from U+0000 to U+0020 inclusive.
_TRIM_CLASS = r"[\x00-\x20]"


def strip_trailing(col: Column, sep: str) -> Column:
    """Remove every trailing occurrence of the single character ``sep``."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return F.rtrim(col, F.lit(sep))


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split on ``sep`` after dropping trailing separators.

    Inner and leading empty fields are kept.  An empty input gives ``[""]``.
    """
    return F.split(strip_trailing(col, sep), _escape(sep), -1)


def java_trim(col: Column) -> Column:
    """Trim leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, rf"^{_TRIM_CLASS}+|{_TRIM_CLASS}+\z", "")


def is_null_marker(col: Column) -> Column:
    """True when the text is empty or ``null`` in any letter case."""
    return (col == "") | (F.lower(col) == "null")


def null_if_marker(col: Column) -> Column:
    """NULL for missing values, the empty string and ``null`` in any case."""
    return F.when(col.isNull() | is_null_marker(col), F.lit(None).cast("string")).otherwise(col)


def _escape(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if sep in r".^$*+?()[]{}|\-" else sep
