"""DataFrame -> DataFrame operators of the ridership pipelines."""
