"""Read and write operations for the event log."""
