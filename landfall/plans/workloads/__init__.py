"""Validation and repair plans for migrated jobs, clusters and groups."""
