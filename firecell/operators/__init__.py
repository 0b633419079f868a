"""DataFrame-to-DataFrame operators shared by batch queries and streaming jobs."""
