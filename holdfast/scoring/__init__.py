"""Churn model scoring: probabilities, explanations and retention actions."""
