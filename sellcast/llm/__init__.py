"""Corpus preparation for language-model training: filtering, deduplication,
redaction, scoring, token counting, encoding and packing of document tables.

Every operator takes a DataFrame of documents and the names of its id and text
columns, and returns a table keyed by the id, so extra columns of the input
never clash with what the operator computes.
"""
