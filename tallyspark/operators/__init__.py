"""DataFrame transformations shared by multiple jobs."""
