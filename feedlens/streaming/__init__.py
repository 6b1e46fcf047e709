"""Running Structured Streaming queries: sinks, completion and progress reporting."""
