"""Jobs and reports on registrations by time bucket and source."""
