"""A music-catalog lakehouse on Spark that builds tables, views and analyses from raw API responses."""

__version__ = "0.1.0"
