"""Sources and sinks: stored tables, raw lines, replayed streams and result writers."""
