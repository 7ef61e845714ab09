"""Load, clean, audit and report on a retail bank's transactions with Spark."""

__version__ = "0.1.0"
