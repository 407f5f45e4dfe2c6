"""Table schemas, scans and file sources and sinks."""
