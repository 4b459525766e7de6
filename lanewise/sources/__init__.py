"""Data sources and sinks: input tables, streams, output tables and scratch storage."""
