"""DataFrame-to-DataFrame operators of the dictionary jobs."""
