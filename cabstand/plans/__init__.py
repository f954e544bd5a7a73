"""Batch jobs that load trips from monthly files into the star schema and maintain it."""
