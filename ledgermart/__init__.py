"""Transforms raw retail invoice exports into an audited star schema using Spark."""

__version__ = "0.1.0"
