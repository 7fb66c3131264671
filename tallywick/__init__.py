"""Tabular analytics, model training and model evaluation as Spark jobs."""

__version__ = "0.1.0"
