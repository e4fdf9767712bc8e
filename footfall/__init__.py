"""footfall: customer-behaviour analytics over mobile-app access logs, on Spark.

The package turns raw daily access-log lines into typed requests and computes
traffic per app and hour, inactive customers, product-interest scores,
recommendations from similar customers, time-decayed search-keyword boards and
token-similarity joins over company names.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst plans
the whole chain and the work spreads over the cluster.

Sub-packages:

- ``functions``: column expressions shared by the operators (field splitting,
  null markers, timestamp and file-day parsing, byte-order keys).
- ``sources``: readers and writers for the input tables, raw log files,
  header-less TSV and per-app output folders.
- ``operators``: the data work, one module per subject.
- ``plans``: runnable jobs that take input and output locations, and the
  named reports that read a folder of tables.
- ``streaming``: Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
