"""Consumption models, fitted by Spark on the full dataset using aggregate and window features."""
