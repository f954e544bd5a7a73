"""Declarative data quality checks, integrity constraints and audits for trip and star tables."""
