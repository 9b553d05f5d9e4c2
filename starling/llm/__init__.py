"""Preparation of training corpora: deduplication, filtering, tokens, packing, archives and search."""
