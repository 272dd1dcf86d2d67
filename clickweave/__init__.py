"""Sessions, customer identity and channel analytics from web event exports, on Apache Spark."""

__version__ = "0.1.0"
