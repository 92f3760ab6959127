"""DataFrame transformations. Writing tables is left to the jobs."""
