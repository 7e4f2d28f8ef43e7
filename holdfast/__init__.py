"""Holdfast: customer churn and retention analytics on Apache Spark."""
