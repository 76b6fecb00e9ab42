"""Structured Streaming jobs. Each publishes every micro-batch to a store exactly once."""
