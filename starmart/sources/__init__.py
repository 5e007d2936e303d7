"""Data sources and sinks: the landing directory, input tables and the warehouse."""
