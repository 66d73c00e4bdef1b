"""Reusable DataFrame operators designed to stay distributed under data skew, when one group holds most of the rows."""
