"""Reports on the prediction and action logs, and the dashboard's source tables."""
