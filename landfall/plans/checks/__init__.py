"""The eight validation checks that verify a source was fully migrated to its target."""
