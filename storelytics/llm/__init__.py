"""Preparing text corpora for training: filters, deduplication, sampling, packing and search."""
