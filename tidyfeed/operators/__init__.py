"""DataFrame-to-DataFrame steps of the curation jobs."""
