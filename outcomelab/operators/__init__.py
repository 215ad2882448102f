"""DataFrame -> DataFrame operators used by the study's jobs."""
