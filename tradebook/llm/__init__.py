"""Preparing text for training language models: filters, deduplication, mixing, formatting."""
