"""Operators for preparing text corpora: language, quality, duplicates, tokens, archives."""
