"""Preparation of training data for language models: filtering, deduplication, sharding, packing."""
