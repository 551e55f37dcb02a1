"""Estimate a video's dislikes from its public engagement metrics and comments using Apache Spark."""

__version__ = "0.1.0"
