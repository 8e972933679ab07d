"""Incremental bronze, silver and gold tables for taxi trips, built on PySpark."""

__version__ = "0.1.0"
