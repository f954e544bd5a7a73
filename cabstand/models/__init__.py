"""Models of demand, duration, fares and cancellations, trained on pre-aggregated trips."""
