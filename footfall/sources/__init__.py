"""Readers and writers: input tables, raw log files and result sinks."""

from footfall.sources.tables import (
    ACCESS_LINES_SCHEMA,
    COMPANY_NAMES_SCHEMA,
    CORP_SUBSCRIPTIONS_SCHEMA,
    KEYWORD_BOARD_SCHEMA,
    TYPED_INPUTS_SCHEMA,
    read_access_lines,
    read_company_names,
    read_corp_subscriptions,
    read_keyword_board,
    read_typed_inputs,
    table_path,
)

__all__ = [
    "ACCESS_LINES_SCHEMA",
    "COMPANY_NAMES_SCHEMA",
    "CORP_SUBSCRIPTIONS_SCHEMA",
    "KEYWORD_BOARD_SCHEMA",
    "TYPED_INPUTS_SCHEMA",
    "read_access_lines",
    "read_company_names",
    "read_corp_subscriptions",
    "read_keyword_board",
    "read_typed_inputs",
    "table_path",
]
