"""Court-opinion analytics on Apache Spark: load, search, count and chart case law."""

__version__ = "0.1.0"
