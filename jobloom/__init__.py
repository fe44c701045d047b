"""Discover job boards, collect their postings and analyse the descriptions, on Spark."""

__version__ = "0.1.0"
