"""Jobs and reports on the view log."""
