"""Preparing text corpora for model training: filters, near-duplicates, packing and shards."""
