"""Incremental ingestion, feature computation, scoring and monitoring with Structured Streaming."""
