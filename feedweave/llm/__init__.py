"""Operators for preparing text corpora: duplicates, quality, language, tokens, packing and leaks."""
