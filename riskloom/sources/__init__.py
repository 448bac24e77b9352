"""Utilities for reading inputs and persisting intermediate and output tables to shared storage."""
