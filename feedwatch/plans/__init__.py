"""Ready-to-run jobs.

Each job takes a SparkSession and a ``Source`` of tables and returns a DataFrame. All other options
are keyword arguments with defaults. Jobs that write data accept an ``output`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
