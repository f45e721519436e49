"""Readers that turn the raw captures into clean, typed DataFrames."""
