"""Catalog table reports: formats, last modification times and migration status."""
