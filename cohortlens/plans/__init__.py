"""Analyses, organised as one package per domain.

In each package, ``queries`` contains the entry points, which take a SparkSession and a source of input tables.
Those that also take an ``output`` directory are end-to-end jobs and publish their tables there. The other modules
implement the logic as DataFrame transformations, and ``sql`` provides DuckDB reference queries to validate the
results independently.
"""
