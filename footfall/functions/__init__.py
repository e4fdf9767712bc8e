"""Column expressions shared by the operators."""

from footfall.functions.text import (
    is_null_marker,
    java_trim,
    null_if_marker,
    split_keep_inner,
    strip_trailing,
)
from footfall.functions.timefmt import file_day, parse_log_timestamp

__all__ = [
    "file_day",
    "is_null_marker",
    "java_trim",
    "null_if_marker",
    "parse_log_timestamp",
    "split_keep_inner",
    "strip_trailing",
]
