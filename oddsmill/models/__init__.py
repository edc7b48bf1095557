"""Machine learning jobs: comparables, clustering, ratings and forecasts."""
