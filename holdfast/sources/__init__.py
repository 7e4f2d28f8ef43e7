"""Utilities for reading inputs and publishing outputs."""
