"""Ingest and analyse feeds of community posts with Spark streaming and batch jobs."""

__version__ = "0.1.0"
