"""End-to-end jobs. Each reads upstream outputs from a warehouse and publishes its own results."""
