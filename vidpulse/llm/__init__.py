"""Preparation of language-model training data: filters, deduplication, mixing, packing, formats and search."""
