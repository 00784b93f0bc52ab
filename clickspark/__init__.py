"""Click-through-rate sample preparation, scoring and evaluation on Spark."""

__version__ = "0.1.0"
