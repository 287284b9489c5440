"""DataFrame -> DataFrame steps of the ingest, scoring and report jobs."""
