"""Collection and analysis of a payment-routing node's data on Apache Spark."""

__version__ = "0.1.0"
