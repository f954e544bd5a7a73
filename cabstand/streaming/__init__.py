"""Structured Streaming jobs. Each run processes the available data, writes results and stops."""
