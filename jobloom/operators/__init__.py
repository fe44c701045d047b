"""DataFrame-to-DataFrame transformations that never modify the store."""
