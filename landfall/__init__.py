"""Landfall: Spark jobs that audit the migration of a fleet of hosted workspaces.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Batch jobs are in
``landfall.plans``, streams in ``landfall.streaming`` and trained models in ``landfall.models``.
"""

__version__ = "0.2.0"
