"""The fire-incident jobs: ingestion, layer refresh, feed monitoring and profiling."""
