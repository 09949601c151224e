"""Spark ML fits, parameter sweeps and evaluation metrics."""
