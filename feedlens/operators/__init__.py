"""DataFrame operators. Each takes DataFrames and returns a DataFrame plan; nothing runs
until the caller writes, collects or starts a stream."""
