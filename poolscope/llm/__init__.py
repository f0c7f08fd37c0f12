"""Preparation of language-model training text: scoring, encoding, filtering, deduplication, packing, sharding and search."""
