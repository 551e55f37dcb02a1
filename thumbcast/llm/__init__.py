"""Corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Nothing else in the library imports this subpackage. ``queries`` binds each operator to its input tables.
"""
