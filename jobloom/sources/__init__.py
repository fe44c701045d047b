"""Readers and writers for input directories, landing zones, the store and scratch storage."""
