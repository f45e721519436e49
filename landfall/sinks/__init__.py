"""Sinks for published reports, incrementally updated tables and intermediate results.

Files are never overwritten or deleted. Every write goes to a new folder and becomes visible only
after Spark marks it complete, so a job can be safely interrupted and restarted at any point.
"""
