"""Warehouse table definitions and their Parquet storage."""

from curricle.warehouse.store import Table, Warehouse

__all__ = ["Table", "Warehouse"]
