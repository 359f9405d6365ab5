"""Sentiment analytics over social posts and company news, built on PySpark."""

__version__ = "0.1.0"
