"""Stored tables that are kept current by merging in only what is new.

Each job keeps its table under ``state_dir`` and picks up where the last run with that folder
ended. Without one it starts from nothing, in scratch space.
"""
