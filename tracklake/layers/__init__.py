"""Transformations for the bronze, silver and gold layers. Writes are handled by ``tracklake.plans``."""
