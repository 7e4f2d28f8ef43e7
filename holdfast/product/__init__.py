"""The subscription product: cleaning, data quality, customer features and churn exploration."""
