"""Lending as a contextual bandit: observe a loan, approve or deny it, and receive a reward.

Duplicate rows are counted once.
"""
