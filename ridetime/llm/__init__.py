"""Corpus preparation for language-model training: deduplication, filtering, tokenization and packing.

Every operator takes a DataFrame of documents (an id column and a text column,
plus any others) and leaves the order of rows undefined. ``queries`` applies
them to a folder of tables.
"""
