"""Corpus preparation for language-model training: extraction, filtering, deduplication, counting and packing.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in a data directory. Nothing else in
the library depends on this subpackage.
"""
