"""Structured Streaming versions of the two-way reconciliation."""
