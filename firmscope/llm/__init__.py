"""Operators for preparing text corpora for language-model training: quality, deduplication, mixing and tokens."""
