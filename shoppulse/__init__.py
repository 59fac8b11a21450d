"""Event analytics for an online shop, as Spark batch and Structured Streaming jobs."""

__version__ = "0.1.0"
