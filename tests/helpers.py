"""Builders for small hand-made inputs."""

from footfall.sources.tables import ACCESS_LINES_SCHEMA


def log_table(spark, files: dict[str, list[str]]):
    """An access_lines table from file name -> lines; offsets are byte positions."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, ACCESS_LINES_SCHEMA)
