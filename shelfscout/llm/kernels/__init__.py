"""Executor-side kernels that process a single batch, region or shard within a Spark task."""
