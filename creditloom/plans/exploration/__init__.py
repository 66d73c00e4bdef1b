"""Exploratory analysis of a loan book. These jobs profile the raw table without deduplicating rows."""
