"""Batch inference with saved networks. Nothing is refitted, and each loan is scored independently."""
