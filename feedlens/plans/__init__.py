"""Ready-made jobs. Each is a function of (spark, tables_dir) that reads the standard
tables below ``tables_dir`` and returns its result as a DataFrame; jobs that stream
run their query to completion first and return the stored result.

Several modules also hold reference SQL (``*_SQL`` constants) that states the same
result over the raw tables for an independent engine; the tests compare both."""
