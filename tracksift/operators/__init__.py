"""DataFrame -> DataFrame operators of the log jobs."""
