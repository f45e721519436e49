"""Drift analysis: field changes, rename detection and source-to-target record matching."""
