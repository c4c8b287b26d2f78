"""Spark jobs that turn monthly police deliveries into a merged case table and published reports."""

__version__ = "0.1.0"
