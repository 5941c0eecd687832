"""Broadband accounting-record analytics on Spark.

The package turns RADIUS-style accounting records (CDRs) sent by access
servers (BRAS) into per-element statistics, open-session counts, rolling
anomaly scores and operator reports.  Every operator is a function from
DataFrame to DataFrame built from Spark SQL expressions, so the same logic
runs on a laptop and on a cluster; the streaming package reuses the same
column expressions on Structured Streaming sources.

Layout:

* ``functions``  – column expressions (field stripping, slot decoding,
  bucketing, guarded ratios) shared by every operator.
* ``sources``    – reading record files and tables, parsing and validating
  lines, and the result-table sinks.
* ``operators``  – topology, rate statistics, sessions, anomalies, reports.
* ``plans``      – end-to-end jobs that read tables from a folder, plus the
  command-line entry points.
* ``streaming``  – the live versions of the jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
