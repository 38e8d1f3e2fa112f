"""User status jobs and reports."""
