"""DataFrame-to-DataFrame steps of the recommender.  None collects a table."""
