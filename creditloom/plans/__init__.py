"""Spark jobs. Each takes a Spark session and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new path under the session's shared directory.
Each package's ``sql`` module holds the reference SQL queries that its jobs are tested against.
"""
