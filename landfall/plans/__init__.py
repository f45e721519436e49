"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the raw table directory and returns a DataFrame. Jobs that publish
tables also take ``output_dir`` and ``replace`` (see ``landfall.sinks.report``). Jobs that can run
for a single workspace pair take its ``source`` and ``target`` URLs.
"""
