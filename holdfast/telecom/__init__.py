"""Feature engineering for the mobile carrier's wide subscriber files."""
