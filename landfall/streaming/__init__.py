"""Structured Streaming jobs that read the raw tables' landing directories.

Each job stores its checkpoint and output under ``state_dir`` and resumes from there. Rows can
arrive weeks late and must still be processed, so no watermark drops late data. The final result
is independent of arrival order, micro-batch boundaries and restarts.
"""
