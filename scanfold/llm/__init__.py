"""Preparing text corpora for language models: tokens, near copies, quality, safety and search."""
