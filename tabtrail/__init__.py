"""Spark jobs that turn exported browsing activity into sessions, topics and dashboards."""

__version__ = "0.1.0"
