"""Spark jobs for partitioned message logs with dynamic source discovery."""

__version__ = "0.1.0"
