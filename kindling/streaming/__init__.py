"""The incident jobs over a feed that arrives as a stream (Structured Streaming with checkpoints)."""
