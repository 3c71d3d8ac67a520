"""Batch job entry points.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output
take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs that only read the star schema accept either a published warehouse or a directory of raw inputs.
"""
