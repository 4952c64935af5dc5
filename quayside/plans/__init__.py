"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write data
also accept an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
