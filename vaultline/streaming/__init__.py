"""Structured Streaming loads of the vault from growing landing tables."""
