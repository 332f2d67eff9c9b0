"""Where records come from: the recorded stream table, archived JSON-lines files, CSV files,
destination tables, and a replayable shard stream for Structured Streaming."""
