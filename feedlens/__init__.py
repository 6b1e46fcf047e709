"""feedlens: social-feed and telemetry analytics as plain Spark DataFrame jobs.

Modules:
  functions  Column expressions (text cleaning, tokens, hashtags, time parts, hashing).
  operators  DataFrame -> DataFrame analyses (authors, places, sampling, graph, sentiment,
             flights, live feed ingestion).
  sources    Readers for tables, files, sockets, counters and topics, plus sinks.
  streaming  Helpers to run Structured Streaming queries to completion and report progress.
  plans      Ready-made jobs of (spark, tables_dir) that read the standard tables.
"""

__version__ = "0.1.0"
