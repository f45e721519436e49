"""Workspace file tree analysis: inventories, missing files and moved files."""
