"""Resumable multi-stage jobs with persisted outputs."""
