"""logsluice: stream ingest and log analytics on Spark DataFrames.

The library reads message topics (as a broker hands them out, or as captured
Parquet tables with the same envelope), parses access logs, counts words per
batch and over sliding windows, tracks and repairs consumer offsets, writes
replay-safe keyed tables and document collections, and compacts small files.

Layout:

- ``functions``: column expressions (line parsing, ids, tokens, cell codecs, JSON).
- ``sources``: readers for message tables, streams and stored tables.
- ``operators``: DataFrame -> DataFrame building blocks (offsets, traffic, words,
  wide table, documents, keyed writes, compaction).
- ``streaming``: running streaming queries with checkpoints and per-batch sinks.
- ``plans``: the end-to-end jobs, each a function ``(spark, root) -> DataFrame``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
