"""Profiles, audits and fraud-rate reports over the logs and the feature tables."""
