"""Batch jobs that write data: layer refreshes, incremental merges, exports and request planning."""
