"""Parsing and profiling raw access-log lines.

A log line has five tab-separated fields: app, customer id, endpoint path,
request arguments and time.  Jobs disagree on what a usable line is, so parsing
computes three admission rules as flags and each report filters on its own:

- *general*: exactly five fields, app ``/`` plus non-blank text, path ``/``
  plus no white space, non-empty time;
- *strict*: the general app, path and time tests, an all-digit customer id and
  bracketed, non-empty arguments (tabs inside the arguments are allowed);
- *loose*: at least four fields and a customer id.

The first line of every file (offset 0) is a header and is dropped whatever it
holds.  Inputs may deliver a physical line (``source_file``, ``offset``) more
than once; the copies are identical.  Because every parsed value is a function
of the line alone, reports filter and project first and remove copies last, so
the shuffle that removes copies carries only the columns a report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import null_if_marker, split_keep_inner
from footfall.functions.timefmt import file_day, parse_log_timestamp

# The three endpoints that carry meaning in the request log.
PRODUCT_PATH = "/m/quote/articles"
CATEGORY_PATH = "/m/subscribe/category"
SEARCH_PATH = "/m/circle/search"

PARSED_COLUMNS = [
    "source_file", "offset", "app", "corp_id", "path", "args", "ts_text", "ts",
    "is_general", "is_strict", "is_loose",
]

# Request shapes, tested in this order against the whole raw line; the first
# full match names the shape.  '.' stands for any character but a line break.
REQUEST_SHAPES = [
    ("identified_with_args", r"(/\S+)\t([0-9]+)\t(/\S*)\t\[(.+)\]\t(.+)"),
    ("anonymous_with_args", r"(/\S+)\t\t(/\S*)\t\[(.+)\]\t(.+)"),
    ("identified_no_args", r"(/\S+)\t([0-9]+)\t(/\S*)\t(.+)"),
    ("anonymous_no_args", r"(/\S+)\t\t(/\S*)\t\t(.+)"),
]
MALFORMED = "malformed"


def full_match(col: Column, pattern: str) -> Column:
    """True when the regular expression matches the whole text."""
    return col.rlike(f"^(?:{pattern})\\z")


def any_full_match(col: Column, patterns: Sequence[str]) -> Column:
    """True when at least one of the expressions matches the whole text."""
    if not patterns:
        return F.lit(False)
    return full_match(col, "|".join(f"(?:{p})" for p in patterns))


def parse_lines(access_lines: DataFrame) -> DataFrame:
    """Typed rows for every non-header line; copies are not removed yet.

    Keeps the raw ``line`` and the field count ``n_fields`` for reports that
    need them; column pruning drops them everywhere else.
    """
    fields = split_keep_inner(F.col("line"), "\t")
    staged = (
        access_lines.where(F.col("offset") != 0)
        # The split runs inside a one-row generator: filters on the parsed
        # columns cannot be pushed below it, so each line is split once
        # instead of once per reference in a pushed-down filter.
        .select("source_file", "offset", "line", F.inline(F.array(F.struct(fields.alias("_fields")))))
        .select(
            "source_file", "offset", "line",
            F.size("_fields").alias("n_fields"),
            F.get("_fields", 0).alias("app"),
            null_if_marker(F.get("_fields", 1)).alias("corp_id"),
            F.get("_fields", 2).alias("path"),
            F.when(F.size("_fields") >= 5,
                   F.array_join(F.slice("_fields", 4, F.size("_fields") - 4), "\t")).alias("args"),
            F.get("_fields", F.size("_fields") - 1).alias("ts_text"),
        )
    )
    app_ok = F.coalesce(full_match(F.col("app"), r"/\S+"), F.lit(False))
    path_ok = F.coalesce(full_match(F.col("path"), r"/\S*"), F.lit(False))
    ts_ok = F.coalesce(F.length("ts_text") > 0, F.lit(False))
    corp_digits = F.coalesce(full_match(F.col("corp_id"), "[0-9]+"), F.lit(False))
    args_ok = F.coalesce(
        (F.length("args") >= 3) & F.col("args").startswith("[") & F.col("args").endswith("]"),
        F.lit(False),
    )
    return staged.select(
        "source_file", "offset", "line", "n_fields", "app", "corp_id", "path", "args", "ts_text",
        parse_log_timestamp(F.col("ts_text")).alias("ts"),
        ((F.col("n_fields") == 5) & app_ok & path_ok & ts_ok).alias("is_general"),
        (app_ok & path_ok & ts_ok & corp_digits & args_ok).alias("is_strict"),
        ((F.col("n_fields") >= 4) & F.col("corp_id").isNotNull()).alias("is_loose"),
    )


def unique_lines(df: DataFrame) -> DataFrame:
    """Keep each physical line (``source_file``, ``offset``) once.

    ``df`` must hold ``source_file`` and ``offset`` and otherwise only values
    computed from the line.  Copies of a physical line are identical, so their
    projected rows are too, and a plain ``distinct`` removes them: a hash
    aggregate on the row, and no sort.  Lines are dealt out to all shuffle
    partitions before that: few are copies, so a task that reads a large part of a
    file, or gets several partitions, would only hold more lines in memory.  A
    stream must remember every line it has seen, so its state holds the two key
    columns alone.
    """
    if df.isStreaming:
        return df.dropDuplicates(["source_file", "offset"])
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, "source_file", "offset").distinct()


def select_lines(lines: DataFrame, rule: Column | str, *columns: Column | str) -> DataFrame:
    """``source_file``, ``offset`` and ``columns`` of the lines that pass ``rule``, each line once.

    ``lines`` is the raw log, as a table or a stream, or the typed lines that
    the ingest stored.  Those are parsed and free of copies, so they are only
    filtered.
    """
    if "is_general" in lines.columns:
        return lines.where(rule).select("source_file", "offset", *columns)
    return unique_lines(parse_lines(lines).where(rule).select("source_file", "offset", *columns))


def unique_raw_lines(access_lines: DataFrame) -> DataFrame:
    """The non-header physical lines, each once, before parsing.

    For outputs that keep nearly every parsed column, shuffling the raw line
    moves about half the bytes of shuffling its parsed fields.
    """
    return unique_lines(access_lines.where(F.col("offset") != 0).select("source_file", "offset", "line"))


def parse_access_lines(access_lines: DataFrame) -> DataFrame:
    """One typed row per physical non-header line, flagged by the three rules."""
    return parse_lines(unique_raw_lines(access_lines)).select(*PARSED_COLUMNS)


def request_shapes(access_lines: DataFrame) -> DataFrame:
    """Line counts per request shape; shapes are exclusive and cover all lines."""
    shape = F.lit(MALFORMED)
    for name, pattern in reversed(REQUEST_SHAPES):
        shape = F.when(F.coalesce(full_match(F.col("line"), pattern), F.lit(False)), F.lit(name)).otherwise(shape)
    return (
        unique_lines(access_lines.where(F.col("offset") != 0).select("source_file", "offset", shape.alias("shape")))
        .groupBy("shape").agg(F.count(F.lit(1)).alias("lines"))
    )


def requests_matching_paths(access_lines: DataFrame,
                            patterns: Sequence[str] = ("/m/quote/.*", "/m/subscribe/.*")) -> DataFrame:
    """General requests whose whole path matches at least one pattern, once each."""
    return select_lines(access_lines, F.col("is_general") & any_full_match(F.col("path"), patterns),
                        "app", "corp_id", "path", "ts")


def quarantined_lines(access_lines: DataFrame) -> DataFrame:
    """Lines that pass none of the three rules, with their origin and field count."""
    return unique_lines(
        parse_lines(access_lines)
        .where(~(F.col("is_general") | F.col("is_strict") | F.col("is_loose")))
        .select("source_file", "offset", "line", F.col("n_fields").cast("int").alias("fields"))
    )


def late_lines(access_lines: DataFrame) -> DataFrame:
    """Lines whose timestamp falls on another day than their file's day.

    ``days_late`` is the file day minus the timestamp's date, negative for
    lines stamped after their file's day.
    """
    parsed = parse_lines(access_lines).select(
        "source_file", "offset", file_day(F.col("source_file")).alias("file_day"), "ts")
    return unique_lines(
        parsed.where(F.col("ts").isNotNull() & (F.to_date("ts") != F.col("file_day")))
        .select("source_file", "offset", "file_day", "ts",
                F.datediff("file_day", F.to_date("ts")).cast("int").alias("days_late"))
    )


# The same rules stated in DuckDB SQL over the ``access_lines`` table: a chain
# of common table expressions ending in ``parsed`` with the parsed columns,
# ``n_fields`` and the raw ``line``.  Queries append ``SELECT ... FROM parsed``.
PARSED_LINES_CTE = r"""
WITH physical AS (
  SELECT DISTINCT source_file, "offset", line FROM access_lines WHERE "offset" <> 0
), split_lines AS (
  SELECT source_file, "offset", line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM physical
), fields AS (
  SELECT source_file, "offset", line, len(f) AS n_fields, f[1] AS app,
         CASE WHEN f[2] = '' OR lower(f[2]) = 'null' THEN NULL ELSE f[2] END AS corp_id,
         f[3] AS path,
         CASE WHEN len(f) >= 5 THEN array_to_string(f[4:len(f) - 1], chr(9)) END AS args,
         f[len(f)] AS ts_text
  FROM split_lines
), tested AS (
  SELECT *,
         coalesce(regexp_full_match(app, '/[^ \t\n\x0B\f\r]+'), false) AS app_ok,
         coalesce(regexp_full_match(path, '/[^ \t\n\x0B\f\r]*'), false) AS path_ok,
         coalesce(length(ts_text) > 0, false) AS ts_ok,
         CASE WHEN regexp_full_match(substr(ts_text, 1, 19),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND CAST(substr(ts_text, 12, 2) AS INT) < 24
                   AND CAST(substr(ts_text, 15, 2) AS INT) < 60
                   AND CAST(substr(ts_text, 18, 2) AS INT) < 60
              THEN try_strptime(substr(ts_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM fields
), parsed AS (
  SELECT source_file, "offset", line, n_fields, app, corp_id, path, args, ts_text, ts,
         (n_fields = 5 AND app_ok AND path_ok AND ts_ok) AS is_general,
         (app_ok AND path_ok AND ts_ok
          AND coalesce(regexp_full_match(corp_id, '[0-9]+'), false)
          AND coalesce(length(args) >= 3 AND starts_with(args, '[') AND suffix(args, ']'), false))
           AS is_strict,
         (n_fields >= 4 AND corp_id IS NOT NULL) AS is_loose
  FROM tested
)
"""

# The file day of ``access_YYYYMMDD.log`` in DuckDB SQL, for a column ``source_file``.
FILE_DAY_SQL = r"""try_strptime(regexp_extract(source_file, '^access_([0-9]{8})\.log$', 1), '%Y%m%d')::DATE"""

PARSE_ACCESS_LINES_SQL = PARSED_LINES_CTE + """
SELECT source_file, "offset", app, corp_id, path, args, ts_text, ts, is_general, is_strict, is_loose
FROM parsed
"""

# '.' of the shape expressions, spelled out so both regex engines agree.
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"

REQUEST_SHAPE_PROFILE_SQL = r"""
WITH physical AS (
  SELECT DISTINCT source_file, "offset", line FROM access_lines WHERE "offset" <> 0
), shaped AS (
  SELECT CASE
    WHEN regexp_full_match(line, '(/[^ \t\n\x0B\f\r]+)\t([0-9]+)\t(/[^ \t\n\x0B\f\r]*)\t\[(ANY+)\]\t(ANY+)') THEN 'identified_with_args'
    WHEN regexp_full_match(line, '(/[^ \t\n\x0B\f\r]+)\t\t(/[^ \t\n\x0B\f\r]*)\t\[(ANY+)\]\t(ANY+)') THEN 'anonymous_with_args'
    WHEN regexp_full_match(line, '(/[^ \t\n\x0B\f\r]+)\t([0-9]+)\t(/[^ \t\n\x0B\f\r]*)\t(ANY+)') THEN 'identified_no_args'
    WHEN regexp_full_match(line, '(/[^ \t\n\x0B\f\r]+)\t\t(/[^ \t\n\x0B\f\r]*)\t\t(ANY+)') THEN 'anonymous_no_args'
    ELSE 'malformed' END AS shape
  FROM physical
)
SELECT shape, count(*) AS lines FROM shaped GROUP BY shape
""".replace("ANY", _ANY)

REQUESTS_MATCHING_PATHS_SQL = PARSED_LINES_CTE + r"""
SELECT source_file, "offset", app, corp_id, path, ts
FROM parsed
WHERE is_general AND regexp_full_match(path, '(?:/m/quote/.*)|(?:/m/subscribe/.*)')
"""

QUARANTINED_ACCESS_LINES_SQL = PARSED_LINES_CTE + """
SELECT source_file, "offset", line, CAST(n_fields AS INTEGER) AS fields
FROM parsed
WHERE NOT (is_general OR is_strict OR is_loose)
"""

LATE_ACCESS_LINES_SQL = PARSED_LINES_CTE + f"""
SELECT source_file, "offset", {FILE_DAY_SQL} AS file_day, ts,
       CAST(date_diff('day', CAST(ts AS DATE), {FILE_DAY_SQL}) AS INTEGER) AS days_late
FROM parsed
WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> {FILE_DAY_SQL}
"""

ACCESS_LOG_INGEST_REPORT_SQL = PARSED_LINES_CTE + f"""
, files AS (SELECT DISTINCT source_file FROM access_lines)
SELECT f.source_file,
       CAST(count(p."offset") AS BIGINT) AS lines,
       CAST(coalesce(sum(CASE WHEN p.is_general THEN 1 ELSE 0 END), 0) AS BIGINT) AS general,
       CAST(coalesce(sum(CASE WHEN p.is_strict THEN 1 ELSE 0 END), 0) AS BIGINT) AS strict,
       CAST(coalesce(sum(CASE WHEN p.is_loose THEN 1 ELSE 0 END), 0) AS BIGINT) AS loose,
       CAST(coalesce(sum(CASE WHEN NOT (p.is_general OR p.is_strict OR p.is_loose) THEN 1 ELSE 0 END), 0)
            AS BIGINT) AS quarantined,
       CAST(coalesce(sum(CASE WHEN p."offset" IS NOT NULL AND p.ts IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
            AS null_ts,
       CAST(coalesce(sum(CASE WHEN p.ts IS NOT NULL AND CAST(p.ts AS DATE) <> {FILE_DAY_SQL.replace("source_file", "f.source_file")}
                              THEN 1 ELSE 0 END), 0) AS BIGINT) AS off_day
FROM files f LEFT JOIN parsed p ON p.source_file = f.source_file
GROUP BY f.source_file
"""
