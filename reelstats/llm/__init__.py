"""Preparing text corpora for language-model training: deduplication, packing, scans and filters."""
