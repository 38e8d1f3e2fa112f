"""Column functions for time buckets, JSON payloads and sketches."""
