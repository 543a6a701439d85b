"""DataFrame -> DataFrame building blocks shared by batch queries and streaming jobs."""
