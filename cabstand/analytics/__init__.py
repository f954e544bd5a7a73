"""Analyses of demand, zone flows and vendor performance over warehouse trips."""
