"""Train and evaluate approval policies. Duplicate rows are counted once.

The monetary reward is one year's interest for a repaid loan, minus the full principal for a default, or 0 for a denial.
"""
