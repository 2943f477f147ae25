"""Data sources and sinks: input tables, logs, the lake and keyed tables."""
