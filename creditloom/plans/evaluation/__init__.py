"""Evaluation of predicted default probabilities against observed outcomes.

Scores are deduplicated and included only if they lie in [0, 1] and belong to a labelled loan.
"""
