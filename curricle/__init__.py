"""A curriculum warehouse on Spark that builds history tables, marts and dashboard KPIs from landed JSON polls."""

__version__ = "0.1.0"
