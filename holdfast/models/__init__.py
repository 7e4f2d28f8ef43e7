"""Churn model training, comparison, ensembling and persistence."""
