"""Constraint checks on the logs and on rows pending ingestion."""
