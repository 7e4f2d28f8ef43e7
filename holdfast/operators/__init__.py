"""General-purpose distributed operators that keep results exact and tasks balanced under key skew."""
