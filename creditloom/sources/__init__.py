"""Readers and writers for input tables and job output on any file system that Spark supports."""
