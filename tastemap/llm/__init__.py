"""Preparing text corpora for language-model training: cleaning, deduplicating, mixing, packing.

Nothing else in the library depends on this subpackage.
"""
