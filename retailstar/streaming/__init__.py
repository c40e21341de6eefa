"""Structured Streaming loads of arriving order-line files."""
