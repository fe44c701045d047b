"""Batch jobs that read their inputs and commit their results to a store atomically."""
