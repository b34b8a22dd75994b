"""actionlake: click-stream, app-activity and text analytics on Spark DataFrames.

Sub-packages:

* :mod:`actionlake.functions` – column expressions (Java-style splitting, strict
  number parsing, time-zone-proof event days);
* :mod:`actionlake.sources` – log-line parser, file, JDBC and message-queue sources;
* :mod:`actionlake.operators` – ``DataFrame → DataFrame`` operators;
* :mod:`actionlake.streaming` – Structured Streaming jobs;
* :mod:`actionlake.plans` – ready-made jobs over a folder of input tables.
"""
