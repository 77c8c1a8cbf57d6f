"""Predictive and clustering models trained on rental data.

Predictive models train only on data before their cut-off, and store evaluation metrics for the
holdout period that follows it.
"""
