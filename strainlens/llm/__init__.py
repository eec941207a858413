"""Prepare a text corpus for language model training: filtering, deduplication, tokenisation and layout.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, rows with a null ID are dropped, null text is treated as empty, invalid UTF-8 bytes are replaced with
U+FFFD, and extra columns are ignored regardless of their names. Documents are always read in full, so the longest
one must fit in a task's memory. Empty input produces an empty result.
"""
