"""Logs, stored tables and file layouts."""
