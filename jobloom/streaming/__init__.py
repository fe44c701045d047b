"""Structured Streaming jobs that incrementally update a store as new files arrive."""
