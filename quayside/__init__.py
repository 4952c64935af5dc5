"""Quayside ingests messy CSV exports into clean, partitioned and tested tables on Apache Spark."""

__version__ = "0.1.0"
