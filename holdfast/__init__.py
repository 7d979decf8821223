"""Holdfast: Spark jobs for the lifecycle of a customer churn model."""

__version__ = "0.2.0"
