"""Performance, valuation and business analytics for sports organisations, on Apache Spark."""

__version__ = "0.1.0"
