"""Spark analytics for ship position reports and for labelled news corpora."""

__version__ = "0.1.0"
