"""Spark pipelines for training and evaluating anemia risk models on child health registry extracts."""

__version__ = "0.1.0"
