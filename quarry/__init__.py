"""quarry: staging, profiling, feature and model jobs built on Spark DataFrames.

Subpackages:

* ``sources``   – readers and writers for files, databases and binary messages.
* ``functions`` – column expressions (validation, text, time, arrays).
* ``operators`` – DataFrame-to-DataFrame building blocks (staging stages,
  joins, aggregates, windows, sampling, cleaning, quality audits).
* ``plans``     – end-to-end jobs over named input tables; each job takes a
  session and the folder holding the tables and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs over spool folders.
* ``models``    – MLlib training, scoring and evaluation jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "models"]
