"""Validate, reconcile and publish insurance asset schedules with Spark."""

__version__ = "0.1.0"
