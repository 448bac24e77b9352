"""Fraud features, reports and models for bank transaction logs, built on PySpark."""

__version__ = "0.1.0"
