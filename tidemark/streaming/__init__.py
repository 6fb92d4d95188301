"""Structured Streaming jobs and keyed stateful stream operators."""
