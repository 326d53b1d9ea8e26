"""DataFrame-to-DataFrame operators of the monthly monitoring jobs."""
