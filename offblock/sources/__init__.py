"""Sources and sinks: CSV exports, JSON lines, topics and keyed tables."""
