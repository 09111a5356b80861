"""Lineage and data-quality analytics over execution metadata, written for PySpark."""

__version__ = "0.1.0"
