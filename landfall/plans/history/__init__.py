"""Commit history analysis: table state, anomalies and write activity."""
