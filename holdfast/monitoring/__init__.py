"""Feature drift and model performance monitoring."""
