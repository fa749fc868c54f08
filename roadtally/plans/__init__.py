"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by its jobs. A job takes
``(spark, data_dir)``, reads the tables in that directory and returns its result. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
