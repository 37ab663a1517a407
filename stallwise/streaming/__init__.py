"""Incremental jobs: a stream of searches and merges of rental export batches."""
