"""Spark jobs and operators for event logs, retail data, demand forecasting and classical ML models."""

__version__ = "0.1.0"
