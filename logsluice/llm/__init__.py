"""Preparation of text corpora for language-model training.

Each module is one operator on a table of documents: deduplication (exact, by
line, near), quality rules, toxicity, pseudonyms, token counts, encoding, binary
token files and packing. ``jobs`` applies them to stored tables.
"""
