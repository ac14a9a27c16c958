"""Data sources and sinks: input tables, landed responses, the catalog, files and scratch storage."""
