"""Incremental jobs: models, id ranges, cursors and the catalog."""
