"""Workspace topology: migration chains, consolidations and unregistered copies."""
