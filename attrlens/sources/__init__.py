"""Sources and sinks: stored tables, per-record files and committed outputs."""
