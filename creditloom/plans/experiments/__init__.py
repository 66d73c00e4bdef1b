"""Parsing and analysis of experiment artifacts: JSON result files, CSV training logs and per-batch records."""
