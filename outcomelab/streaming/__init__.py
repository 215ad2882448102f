"""Structured Streaming jobs that keep cohort tables and counts current as returns arrive."""
