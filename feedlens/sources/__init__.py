"""Readers and writers: tables, files, catalog views, streams and sinks."""
