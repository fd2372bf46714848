"""Ingest, clean, validate, aggregate and score payment transactions with PySpark."""

from txnlake.lake import Lake

__all__ = ["Lake"]
