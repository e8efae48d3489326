"""Operators that prepare text corpora for language-model training:
deduplication, quality scoring, mixing, tokenising, packing and search."""
