"""DataFrame -> DataFrame building blocks: transforms, dedup, merge, aggregates, quality and profiling."""
