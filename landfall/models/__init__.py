"""Models trained with Spark on features derived from the raw tables."""
