"""Load, reconcile, profile and clean hourly CSV deliveries with Apache Spark."""

__version__ = "0.1.0"
